, q AS (SELECT quantile_cont(payment_value, 0.01) AS lo, quantile_cont(payment_value, 0.99) AS hi FROM pv)
SELECT order_id, payment_sequential, payment_value, least(greatest(payment_value, lo), hi) AS payment_value_w FROM pv, q
