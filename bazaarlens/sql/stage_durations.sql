, m AS (SELECT stage, CAST(count(*) AS BIGINT) AS n_orders, avg(micros) / 86400000000.0 AS mean_days FROM stages GROUP BY stage)
SELECT stage, n_orders, mean_days, CASE WHEN (SELECT sum(mean_days) FROM m) <> 0 THEN 100.0 * mean_days / (SELECT sum(mean_days) FROM m) END AS share_pct FROM m
