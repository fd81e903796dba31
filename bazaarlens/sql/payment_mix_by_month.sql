, m AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month FROM co),
c AS (SELECT m.purchase_month, p.payment_type, count(*) AS n_rows, sum(CAST(p.payment_value AS DECIMAL(18,2))) AS v, avg(p.payment_installments) AS mean_installments
      FROM cp p JOIN m ON p.order_id = m.order_id GROUP BY 1, 2)
SELECT purchase_month, payment_type, CAST(n_rows AS BIGINT) AS n_rows, CAST(v AS DOUBLE) AS value,
       CASE WHEN sum(v) OVER (PARTITION BY purchase_month) <> 0 THEN 100.0 * CAST(v AS DOUBLE) / CAST(sum(v) OVER (PARTITION BY purchase_month) AS DOUBLE) END AS value_share_pct,
       mean_installments
FROM c
