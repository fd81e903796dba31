, rk AS (
  SELECT rank() OVER (ORDER BY payment_value) + (count(*) OVER (PARTITION BY payment_value) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY payment_installments) + (count(*) OVER (PARTITION BY payment_installments) - 1) / 2.0 AS ry
  FROM pv)
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS rho FROM rk
