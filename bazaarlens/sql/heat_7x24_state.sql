, d AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM co WHERE order_purchase_timestamp IS NOT NULL)
SELECT b.customer_state, CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS weekday,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_orders
FROM d JOIN buyers b ON d.customer_id = b.customer_id GROUP BY 1, 2, 3
