SELECT DISTINCT order_id, order_purchase_timestamp AS purchase_dt,
       CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS days_total_fulfillment
FROM co
