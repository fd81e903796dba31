, present AS (
  SELECT DISTINCT order_id, product_id, product_category_name AS c FROM abt
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND product_category_name IS NOT NULL),
partners AS (
  SELECT a.product_id, b.product_id AS partner_id, count(DISTINCT a.order_id) AS n_orders
  FROM present a JOIN present b ON a.order_id = b.order_id AND a.product_id <> b.product_id AND a.c <> b.c
  GROUP BY a.product_id, b.product_id),
bought AS (SELECT DISTINCT customer_unique_id, product_id FROM abt WHERE customer_unique_id IS NOT NULL),
popular AS (SELECT product_id AS partner_id, count(DISTINCT order_id) AS n FROM abt GROUP BY product_id),
scored AS (
  SELECT customer_unique_id, partner_id, CAST(sum(n_orders) AS BIGINT) AS score
  FROM bought JOIN partners USING (product_id) GROUP BY ALL),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, n DESC, partner_id) AS place
  FROM scored s JOIN popular USING (partner_id)
  WHERE (customer_unique_id, partner_id) NOT IN (SELECT (customer_unique_id, product_id) FROM bought))
SELECT customer_unique_id, CAST(place AS INTEGER) AS rec_rank, partner_id AS product_id, score FROM ranked WHERE place <= 10
