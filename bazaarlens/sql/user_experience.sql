SELECT customer_unique_id, mean_fulfillment_days, mean_freight, mean_weight_g FROM ux
