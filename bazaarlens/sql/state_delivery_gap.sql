, s AS (SELECT customer_state, CAST(count(*) AS BIGINT) AS n_orders, avg(days_total_fulfillment) AS mean_days, median(days_total_fulfillment) AS median_days FROM dlv GROUP BY 1)
SELECT customer_state, n_orders, mean_days, median_days,
       mean_days - (SELECT mean_days FROM s WHERE customer_state = (SELECT customer_state FROM base_state)) AS gap_days
FROM s
