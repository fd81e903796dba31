, m AS (SELECT purchase_month, stage, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders, avg(micros) / 86400000000.0 AS mean_days FROM stages GROUP BY 1, 2)
SELECT purchase_month, stage, n_orders, mean_days,
       CASE WHEN sum(mean_days) OVER (PARTITION BY purchase_month) <> 0 THEN 100.0 * mean_days / sum(mean_days) OVER (PARTITION BY purchase_month) END AS share_pct
FROM m
