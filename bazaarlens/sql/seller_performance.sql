, od AS (SELECT DISTINCT order_id, order_delivered_customer_date IS NOT NULL AS delivered,
                coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late FROM co),
l AS (SELECT i.*, od.delivered, od.late FROM order_items i JOIN od ON i.order_id = od.order_id WHERE i.seller_id IS NOT NULL)
SELECT l.seller_id, s.seller_state, CAST(count(*) AS BIGINT) AS n_items, CAST(count(DISTINCT l.order_id) AS BIGINT) AS n_orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) + coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS item_revenue,
       CAST(count(DISTINCT l.order_id) FILTER (WHERE delivered) AS BIGINT) AS n_delivered,
       CAST(count(DISTINCT l.order_id) FILTER (WHERE delivered AND late) AS BIGINT) AS n_late
FROM l LEFT JOIN sellers s ON l.seller_id = s.seller_id GROUP BY 1, 2
