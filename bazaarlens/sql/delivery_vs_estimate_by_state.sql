, d AS (SELECT DISTINCT order_id, customer_id, order_delivered_customer_date AS dl, order_estimated_delivery_date AS es FROM co
        WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT b.customer_state, CAST(count(*) AS BIGINT) AS n_orders, CAST(count(*) FILTER (WHERE dl > es) AS BIGINT) AS n_late,
       100.0 * count(*) FILTER (WHERE dl > es) / count(*) AS late_pct,
       avg((epoch_us(es) - epoch_us(dl)) / 86400000000.0) AS mean_days_early
FROM d JOIN buyers b ON d.customer_id = b.customer_id GROUP BY 1
