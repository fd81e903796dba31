, od AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM shop_orders)
SELECT od.purchase_date, CAST(count(DISTINCT pv.order_id) AS BIGINT) AS n_orders,
       CAST(sum(CAST(pv.payment_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM pv JOIN od ON pv.order_id = od.order_id WHERE od.purchase_date IS NOT NULL GROUP BY 1
