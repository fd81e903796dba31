, sp AS (SELECT DISTINCT b.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month
         FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
         WHERE b.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
sf AS (SELECT *, min(purchase_month) OVER (PARTITION BY customer_unique_id) AS first_month FROM sp)
SELECT first_month, CAST((year(purchase_month) - year(first_month)) * 12 + (month(purchase_month) - month(first_month)) AS BIGINT) AS cohort_index,
       CAST(count(*) AS BIGINT) AS n_users
FROM sf GROUP BY 1, 2
