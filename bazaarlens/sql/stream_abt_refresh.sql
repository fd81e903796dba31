SELECT order_id, customer_unique_id, customer_state, purchase_dt, purchase_month, days_total_fulfillment, payment_value,
       order_item_id, product_id, price, freight_value, product_category_name, product_weight_g
FROM abt
