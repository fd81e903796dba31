SELECT coalesce(n.product_category_name_english, a.product_category_name) AS category_label,
       CAST(count(*) AS BIGINT) AS n_items,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) + coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS item_revenue,
       n.product_category_name_english IS NOT NULL AS translated
FROM abt a LEFT JOIN category_names n ON a.product_category_name = n.product_category_name
GROUP BY 1, 4
