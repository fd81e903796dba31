, od AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_id IS NOT NULL)
SELECT "check", CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT 'items_no_order' AS "check", (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)) AS n_rows
  UNION ALL SELECT 'payments_no_order', (SELECT count(*) FROM order_payments p WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id))
  UNION ALL SELECT 'orders_no_buyer', (SELECT count(*) FROM od WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = od.customer_id))
  UNION ALL SELECT 'items_no_product', (SELECT count(*) FROM order_items i WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
  UNION ALL SELECT 'items_null_product', (SELECT count(*) FROM order_items WHERE product_id IS NULL)
  UNION ALL SELECT 'items_no_seller', (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id))
  UNION ALL SELECT 'orders_no_items', (SELECT count(*) FROM od WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = od.order_id))
  UNION ALL SELECT 'orders_no_payment', (SELECT count(*) FROM od WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = od.order_id)))
