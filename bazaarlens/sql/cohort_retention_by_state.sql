, fs AS (
  SELECT customer_unique_id, customer_state FROM (
    SELECT customer_unique_id, customer_state,
           row_number() OVER (PARTITION BY customer_unique_id
                              ORDER BY order_purchase_timestamp NULLS FIRST, customer_state NULLS FIRST) AS rn
    FROM abt WHERE customer_unique_id IS NOT NULL AND purchase_month IS NOT NULL)
  WHERE rn = 1),
sc AS (
  SELECT f.customer_state, u.first_month, u.cohort_index, count(*) AS n_users
  FROM ufm u JOIN fs f ON f.customer_unique_id = u.customer_unique_id
  GROUP BY f.customer_state, u.first_month, u.cohort_index)
SELECT c.customer_state, c.first_month, c.cohort_index, CAST(c.n_users AS BIGINT) AS n_users,
       round_even(c.n_users / z.n_users, 4) * 100 AS retention_pct
FROM sc c JOIN sc z
  ON c.customer_state = z.customer_state AND c.first_month = z.first_month AND z.cohort_index = 0
