SELECT purchase_month, product_category_name, CAST(count(*) AS BIGINT) AS n_items, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) + coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS item_revenue
FROM abt GROUP BY 1, 2
