SELECT rule, table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_broken AS BIGINT) AS n_broken FROM (
  SELECT 'payment_order_id_present' AS rule, 'order_payments' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE order_id IS NULL) AS n_broken FROM pay
  UNION ALL SELECT 'payment_sequential_min_1', 'order_payments', count(*), count(*) FILTER (WHERE NOT coalesce(payment_sequential >= 1, false)) FROM pay
  UNION ALL SELECT 'payment_installments_min_1', 'order_payments', count(*), count(*) FILTER (WHERE NOT coalesce(payment_installments >= 1, false)) FROM pay
  UNION ALL SELECT 'payment_value_positive', 'order_payments', count(*), count(*) FILTER (WHERE NOT coalesce(payment_value > 0, false)) FROM pay
  UNION ALL SELECT 'payment_type_known', 'order_payments', count(*), count(*) FILTER (WHERE NOT coalesce(payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card'), false)) FROM pay
  UNION ALL SELECT 'order_id_present', 'shop_orders', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'order_customer_present', 'shop_orders', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'order_status_present', 'shop_orders', count(*), count(*) FILTER (WHERE order_status IS NULL) FROM shop_orders)
