SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null_first AS BIGINT) AS n_null_first FROM (
  SELECT 'shop_orders' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE order_id IS NULL) AS n_null_first FROM shop_orders
  UNION ALL SELECT 'order_payments', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM order_payments
  UNION ALL SELECT 'order_items', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM order_items
  UNION ALL SELECT 'buyers', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM buyers
  UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE product_id IS NULL) FROM products
  UNION ALL SELECT 'sellers', count(*), count(*) FILTER (WHERE seller_id IS NULL) FROM sellers
  UNION ALL SELECT 'category_names', count(*), count(*) FILTER (WHERE product_category_name IS NULL) FROM category_names)
