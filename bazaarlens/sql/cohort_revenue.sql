, o AS (SELECT DISTINCT customer_unique_id, order_id, purchase_month, payment_value FROM abt WHERE customer_unique_id IS NOT NULL AND purchase_month IS NOT NULL),
f AS (SELECT customer_unique_id, min(purchase_month) AS first_month FROM o GROUP BY 1),
sz AS (SELECT first_month, count(*) AS n0 FROM f GROUP BY 1),
cell AS (SELECT f.first_month, CAST((year(o.purchase_month) - year(f.first_month)) * 12 + (month(o.purchase_month) - month(f.first_month)) AS BIGINT) AS cohort_index,
                count(DISTINCT o.order_id) AS n_orders, sum(CAST(o.payment_value AS DECIMAL(18,2))) AS rev
         FROM o JOIN f ON o.customer_unique_id = f.customer_unique_id GROUP BY 1, 2)
SELECT c.first_month, c.cohort_index, CAST(c.n_orders AS BIGINT) AS n_orders, CAST(c.rev AS DOUBLE) AS revenue, CAST(c.rev AS DOUBLE) / sz.n0 AS revenue_per_user
FROM cell c LEFT JOIN sz ON c.first_month = sz.first_month
