SELECT r.customer_unique_id, r.frequency, r.monetary, u.mean_fulfillment_days, u.mean_freight, u.mean_weight_g, r.is_churn
FROM rfm r JOIN ux u ON r.customer_unique_id = u.customer_unique_id
