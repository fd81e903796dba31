SELECT r.customer_unique_id, f.first_month, r.last_dt AS last_purchase_dt, r.frequency, r.monetary, f.n_months
FROM (SELECT customer_unique_id, max(last_dt) AS last_dt, CAST(count(*) AS BIGINT) AS frequency,
             CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS monetary FROM po GROUP BY 1) r
JOIN (SELECT customer_unique_id, min(purchase_month) AS first_month, CAST(count(*) AS BIGINT) AS n_months FROM um GROUP BY 1) f
  ON r.customer_unique_id = f.customer_unique_id
