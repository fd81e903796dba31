, present AS (
  SELECT DISTINCT order_id, product_id, product_category_name AS c FROM abt
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND product_category_name IS NOT NULL),
partners AS (
  SELECT a.product_id, b.product_id AS partner_id, count(DISTINCT a.order_id) AS n_orders
  FROM present a JOIN present b ON a.order_id = b.order_id AND a.product_id <> b.product_id AND a.c <> b.c
  GROUP BY a.product_id, b.product_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n_orders DESC, partner_id) AS place FROM partners)
SELECT product_id, CAST(place AS INTEGER) AS partner_rank, partner_id, n_orders FROM ranked WHERE place <= 10
