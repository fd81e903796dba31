, d AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM co WHERE order_purchase_timestamp IS NOT NULL),
c AS (SELECT CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS weekday, CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, count(*) AS n FROM d GROUP BY 1, 2)
SELECT CAST(w.i AS INTEGER) AS weekday, CAST(h.i AS INTEGER) AS hour, CAST(coalesce(c.n, 0) AS BIGINT) AS n_orders
FROM range(7) w(i) CROSS JOIN range(24) h(i) LEFT JOIN c ON c.weekday = w.i AND c.hour = h.i
