SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
  CASE WHEN NOT coalesce(payment_installments >= 1, false) THEN 'installments_min_1'
       WHEN NOT coalesce(payment_value > 0, false) THEN 'value_positive'
       WHEN NOT coalesce(payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card'), false) THEN 'type_known' END AS reject_reason
FROM pay
