, ranked AS (
  SELECT row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS pos,
         sum(CAST(monetary AS DECIMAL(18,2))) OVER (ORDER BY monetary DESC, customer_unique_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM rfm),
tot AS (SELECT count(*) AS n, CAST(ceil(3.0 / 100.0 * count(*)) AS BIGINT) AS n_top, sum(CAST(monetary AS DECIMAL(18,2))) AS total FROM rfm)
SELECT CAST(n AS BIGINT) AS n_users, n_top,
  CASE WHEN total <> 0 THEN 100.0 * CAST(coalesce((SELECT max(cum) FROM ranked WHERE pos <= n_top), 0) AS DOUBLE) / CAST(total AS DOUBLE) END AS top_revenue_pct,
  CAST((SELECT min(pos) FROM ranked WHERE cum * 2 >= total) AS BIGINT) AS half_users,
  CASE WHEN n > 0 THEN 100.0 * (SELECT min(pos) FROM ranked WHERE cum * 2 >= total) / n END AS half_users_pct
FROM tot
