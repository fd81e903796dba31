, oc AS (SELECT DISTINCT i.order_id, p.product_category_name AS c FROM order_items i JOIN products p ON i.product_id = p.product_id
         WHERE p.product_category_name IS NOT NULL)
SELECT a.c AS category_a, b.c AS category_b, CAST(count(*) AS BIGINT) AS n
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c <> b.c GROUP BY 1, 2
