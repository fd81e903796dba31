, s AS (SELECT purchase_month, customer_state, CAST(count(*) AS BIGINT) AS n_orders, avg(days_total_fulfillment) AS mean_days, median(days_total_fulfillment) AS median_days FROM dlv GROUP BY 1, 2)
SELECT s.purchase_month, s.customer_state, s.n_orders, s.mean_days, s.median_days, s.mean_days - b.mean_days AS gap_days
FROM s LEFT JOIN s b ON b.purchase_month = s.purchase_month AND b.customer_state = (SELECT customer_state FROM base_state)
