SELECT customer_unique_id, recency, frequency, monetary, is_churn FROM rfm
