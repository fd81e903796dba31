, months AS (
  SELECT CAST(unnest(generate_series(CAST(min(purchase_month) AS TIMESTAMP), CAST(max(purchase_month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM abt),
state AS (
  SELECT m.month, a.customer_unique_id,
         floor((epoch_us(m.month + INTERVAL 1 MONTH) - epoch_us(max(a.purchase_dt))) / 86400000000.0) > 180 AS churned
  FROM months m JOIN abt a ON a.purchase_dt < m.month + INTERVAL 1 MONTH
  WHERE a.customer_unique_id IS NOT NULL GROUP BY m.month, a.customer_unique_id),
flow AS (
  SELECT s.month, s.churned, p.churned AS before
  FROM state s LEFT JOIN state p ON p.customer_unique_id = s.customer_unique_id AND p.month + INTERVAL 1 MONTH = s.month)
SELECT month, count(*) AS n_known, count(*) FILTER (before IS NULL) AS n_new, count(*) FILTER (churned) AS n_churned,
       count(*) FILTER (churned AND NOT before) AS n_lapsed, count(*) FILTER (before AND NOT churned) AS n_returned,
       100.0 * count(*) FILTER (churned) / count(*) AS churn_pct
FROM flow GROUP BY month
