, bought AS (SELECT order_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS month FROM shop_orders GROUP BY order_id),
watched AS (
  SELECT 'order_status' AS column_name, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         CAST(NULL AS DOUBLE) AS number, order_status AS text FROM shop_orders
  UNION ALL SELECT 'price', month, price, NULL FROM order_items JOIN bought USING (order_id)
  UNION ALL SELECT 'freight_value', month, freight_value, NULL FROM order_items JOIN bought USING (order_id)
  UNION ALL SELECT 'payment_installments', month, payment_installments, NULL FROM pay JOIN bought USING (order_id)
  UNION ALL SELECT 'payment_value', month, payment_value, NULL FROM pay JOIN bought USING (order_id)
  UNION ALL SELECT 'payment_type', month, NULL, payment_type FROM pay JOIN bought USING (order_id)),
sizes AS (
  SELECT column_name, month, count(*) AS n_rows, count(number) + count(text) AS n_values FROM watched GROUP BY ALL),
filled AS (
  SELECT *, lag(month) OVER w AS month_before, lag(n_values) OVER w AS n_before
  FROM sizes WHERE n_values > 0 WINDOW w AS (PARTITION BY column_name ORDER BY month)),
shares AS (
  SELECT f.column_name, f.month, w.number, w.text,
         count(*) FILTER (w.month = f.month) / any_value(f.n_values) - count(*) FILTER (w.month <> f.month) / any_value(f.n_before) AS gap
  FROM filled f JOIN watched w ON w.column_name = f.column_name AND w.month IN (f.month, f.month_before)
  WHERE f.month_before IS NOT NULL AND (w.number IS NOT NULL OR w.text IS NOT NULL)
  GROUP BY f.column_name, f.month, w.number, w.text),
running AS (SELECT *, sum(gap) OVER (PARTITION BY column_name, month ORDER BY number) AS total FROM shares),
shifts AS (
  SELECT column_name, month, CASE WHEN count(text) > 0 THEN sum(abs(gap)) / 2 ELSE max(abs(total)) END AS shift
  FROM running GROUP BY column_name, month)
SELECT s.column_name, s.month, s.n_rows, 100.0 * (s.n_rows - s.n_values) / s.n_rows AS missing_pct, h.shift
FROM sizes s LEFT JOIN shifts h ON h.column_name = s.column_name AND h.month = s.month
