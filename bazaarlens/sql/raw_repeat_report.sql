SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct_rows AS BIGINT) AS n_distinct_rows, CAST(n_null_key AS BIGINT) AS n_null_key,
       CAST(n_key_groups AS BIGINT) AS n_key_groups, CAST(n_keyed - n_key_groups AS BIGINT) AS n_key_repeats FROM (
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS n_distinct_rows,
         (SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS n_null_key, (SELECT count(DISTINCT order_id) FROM shop_orders) AS n_key_groups,
         (SELECT count(*) FROM shop_orders WHERE order_id IS NOT NULL) AS n_keyed
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)),
         (SELECT count(*) FROM order_payments WHERE order_id IS NULL OR payment_sequential IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)),
         (SELECT count(*) FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
         (SELECT count(*) FROM order_items WHERE order_id IS NULL OR order_item_id IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)),
         (SELECT count(*) FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
  UNION ALL SELECT 'buyers', (SELECT count(*) FROM buyers), (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)),
         (SELECT count(*) FROM buyers WHERE customer_id IS NULL), (SELECT count(DISTINCT customer_id) FROM buyers), (SELECT count(*) FROM buyers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
         (SELECT count(*) FROM products WHERE product_id IS NULL), (SELECT count(DISTINCT product_id) FROM products), (SELECT count(*) FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)),
         (SELECT count(*) FROM sellers WHERE seller_id IS NULL), (SELECT count(DISTINCT seller_id) FROM sellers), (SELECT count(*) FROM sellers WHERE seller_id IS NOT NULL)
  UNION ALL SELECT 'category_names', (SELECT count(*) FROM category_names), (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)),
         (SELECT count(*) FROM category_names WHERE product_category_name IS NULL), (SELECT count(DISTINCT product_category_name) FROM category_names),
         (SELECT count(*) FROM category_names WHERE product_category_name IS NOT NULL))
