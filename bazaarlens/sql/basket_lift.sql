, present AS (SELECT DISTINCT order_id, product_category_name AS c FROM abt WHERE product_category_name IS NOT NULL AND order_id IS NOT NULL),
percat AS (SELECT c, count(*) AS n_cat FROM present GROUP BY c),
tot AS (SELECT count(DISTINCT order_id) AS n_orders FROM present)
SELECT p.category_a, p.category_b, p.n, CAST(a.n_cat AS BIGINT) AS n_a, CAST(b.n_cat AS BIGINT) AS n_b,
       p.n / tot.n_orders AS support, p.n / a.n_cat AS confidence, p.n * tot.n_orders / (a.n_cat * b.n_cat) AS lift
FROM pairs p JOIN percat a ON p.category_a = a.c JOIN percat b ON p.category_b = b.c, tot
