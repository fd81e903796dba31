SELECT order_id, pay_amount, CAST(n_payment_rows AS BIGINT) AS n_payment_rows FROM pt
