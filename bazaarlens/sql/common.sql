-- Shared definitions: payments with NaN read as null, the payment contract,
-- timeline flags, reconciliation, clean orders and payments, the item-grain
-- base table, cohorts and per-person RFM values.
WITH
pay AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments,
         CASE WHEN lower(CAST(payment_value AS VARCHAR)) = 'nan' THEN NULL ELSE payment_value END AS payment_value
  FROM order_payments),
pv AS (
  SELECT * FROM pay
  WHERE payment_installments >= 1 AND payment_value > 0
    AND payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card')),
flags AS (
  SELECT o.*,
    coalesce(order_status = 'delivered', false) AND order_delivered_customer_date IS NULL AS c1,
    NOT coalesce(order_status = 'delivered', false) AND order_delivered_customer_date IS NOT NULL AS c2,
    coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS c3,
    coalesce(order_delivered_carrier_date < order_approved_at, false) AS c4,
    coalesce(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) > 180, false) AS c5
  FROM shop_orders o),
tl AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM flags WHERE NOT (c1 OR c2 OR c3 OR c4 OR c5)),
it AS (
  SELECT order_id,
         CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) + coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS item_amount,
         count(*) AS n_item_rows
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id),
pt AS (
  SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS pay_amount, count(*) AS n_payment_rows
  FROM pv WHERE order_id IS NOT NULL GROUP BY order_id),
mm AS (
  SELECT it.order_id, item_amount, pay_amount, CAST(item_amount - pay_amount AS DECIMAL(18,2)) AS diff
  FROM it JOIN pt ON it.order_id = pt.order_id
  WHERE abs(item_amount - pay_amount) > 0.05),
co AS (SELECT * FROM tl WHERE NOT EXISTS (SELECT 1 FROM mm WHERE mm.order_id = tl.order_id)),
cp AS (SELECT * FROM pv WHERE EXISTS (SELECT 1 FROM co WHERE co.order_id = pv.order_id)),
opv AS (
  SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS payment_value
  FROM cp GROUP BY order_id),
abt AS (
  SELECT co.order_id, co.customer_id, co.order_status, co.order_purchase_timestamp, co.order_approved_at,
         co.order_delivered_carrier_date, co.order_delivered_customer_date, co.order_estimated_delivery_date,
         co.order_purchase_timestamp AS purchase_dt,
         CAST(date_trunc('month', co.order_purchase_timestamp) AS DATE) AS purchase_month,
         (epoch_us(co.order_delivered_customer_date) - epoch_us(co.order_purchase_timestamp)) / 86400000000.0 AS days_total_fulfillment,
         b.customer_unique_id, b.customer_state, opv.payment_value,
         i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
         p.product_category_name, p.product_weight_g
  FROM co
  JOIN buyers b ON co.customer_id = b.customer_id
  JOIN opv ON co.order_id = opv.order_id
  JOIN order_items i ON co.order_id = i.order_id
  JOIN products p ON i.product_id = p.product_id),
um AS (
  SELECT DISTINCT customer_unique_id, purchase_month FROM abt
  WHERE customer_unique_id IS NOT NULL AND purchase_month IS NOT NULL),
ufm AS (
  SELECT customer_unique_id, purchase_month, first_month,
         CAST((year(purchase_month) - year(first_month)) * 12 + (month(purchase_month) - month(first_month)) AS BIGINT) AS cohort_index
  FROM (SELECT *, min(purchase_month) OVER (PARTITION BY customer_unique_id) AS first_month FROM um)),
cc AS (
  SELECT first_month, cohort_index, count(*) AS n_users FROM ufm GROUP BY first_month, cohort_index),
coh AS (
  SELECT c.first_month, c.cohort_index, CAST(c.n_users AS BIGINT) AS n_users,
         round_even(c.n_users / z.n_users, 4) * 100 AS retention_pct
  FROM cc c JOIN cc z ON c.first_month = z.first_month AND z.cohort_index = 0),
snap AS (SELECT max(purchase_dt) + INTERVAL 1 DAY AS snapshot FROM abt),
po AS (
  SELECT customer_unique_id, order_id, max(purchase_dt) AS last_dt,
         sum(DISTINCT CAST(payment_value AS DECIMAL(18,2))) AS order_value
  FROM abt WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id, order_id),
rfm AS (
  SELECT customer_unique_id,
         CAST(floor((epoch_us((SELECT snapshot FROM snap)) - epoch_us(max(last_dt))) / 86400000000.0) AS BIGINT) AS recency,
         CAST(count(*) AS BIGINT) AS frequency,
         CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS monetary,
         CAST(floor((epoch_us((SELECT snapshot FROM snap)) - epoch_us(max(last_dt))) / 86400000000.0) > 180 AS INTEGER) AS is_churn
  FROM po GROUP BY customer_unique_id),
stand AS (
  SELECT *, CAST(2 * is_churn + CASE WHEN monetary > 150.0 THEN 1 ELSE 0 END AS INTEGER) AS cluster FROM rfm),
cmeans AS (
  SELECT cluster, CAST(count(*) AS BIGINT) AS n_users, avg(recency) AS mean_recency,
         avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
  FROM stand GROUP BY cluster),
meds AS (
  SELECT median(mean_recency) AS r, median(mean_frequency) AS f, median(mean_monetary) AS m FROM cmeans),
labels AS (
  SELECT cluster,
    CASE WHEN mean_monetary > m AND mean_frequency > f THEN 'VIP Loyalists'
         WHEN mean_recency > r AND mean_monetary > m THEN 'Sleeping Big-Spenders'
         WHEN mean_recency < r AND mean_frequency <= f THEN 'Promising New'
         ELSE 'Low-Value Churned' END AS segment
  FROM cmeans, meds),
seg AS (SELECT s.*, l.segment FROM stand s JOIN labels l ON s.cluster = l.cluster),
ux AS (
  SELECT customer_unique_id, avg(days_total_fulfillment) AS mean_fulfillment_days,
         avg(freight_value) AS mean_freight, avg(product_weight_g) AS mean_weight_g
  FROM abt WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id),
lineage AS (
  SELECT 'schema' AS step, (SELECT count(*) FROM pay) AS n_in, (SELECT count(*) FROM pv) AS n_out
  UNION ALL SELECT 'timeline', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM tl)
  UNION ALL SELECT 'reconciliation', (SELECT count(*) FROM tl), (SELECT count(*) FROM co)),
dco AS (SELECT DISTINCT * FROM co),
stages AS (
  SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, s.stage, s.micros
  FROM dco, LATERAL (
    SELECT 'approval' AS stage, epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS micros
    UNION ALL SELECT 'handling', epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)
    UNION ALL SELECT 'line_haul', epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) s
  WHERE order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
dlv AS (
  SELECT DISTINCT order_id, customer_state, days_total_fulfillment, purchase_month FROM abt
  WHERE days_total_fulfillment IS NOT NULL AND customer_state IS NOT NULL),
base_state AS (
  SELECT customer_state FROM (SELECT customer_state, count(*) AS n FROM dlv GROUP BY customer_state)
  ORDER BY n DESC, customer_state LIMIT 1),
pairs AS (
  SELECT a.c AS category_a, b.c AS category_b, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT DISTINCT order_id, product_category_name AS c FROM abt WHERE product_category_name IS NOT NULL) a
  JOIN (SELECT DISTINCT order_id, product_category_name AS c FROM abt WHERE product_category_name IS NOT NULL) b
    ON a.order_id = b.order_id AND a.c <> b.c
  GROUP BY a.c, b.c)
