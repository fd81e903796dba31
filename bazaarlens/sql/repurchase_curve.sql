, orders AS (
  SELECT customer_unique_id, order_id, max(purchase_dt) AS bought FROM abt WHERE customer_unique_id IS NOT NULL GROUP BY ALL),
persons AS (SELECT customer_unique_id, list_sort(list(bought)) AS times FROM orders GROUP BY customer_unique_id),
waits AS (
  SELECT len(times) > 1 AS again,
         CAST(floor((epoch_us(coalesce(times[2], (SELECT snapshot FROM snap))) - epoch_us(times[1])) / 86400000000.0) AS BIGINT) AS days
  FROM persons),
ended AS (SELECT days, count(*) AS n_second FROM waits WHERE again GROUP BY days),
risk AS (SELECT e.days, e.n_second, count(*) AS n_at_risk FROM ended e JOIN waits w ON w.days >= e.days GROUP BY e.days, e.n_second)
SELECT days, n_at_risk, n_second, 100 * product(1 - n_second / n_at_risk) OVER (ORDER BY days) AS waiting_pct FROM risk
