SELECT step, CAST(n_in AS BIGINT) AS n_in, CAST(n_in - n_out AS BIGINT) AS n_dropped,
       CASE WHEN n_in > 0 THEN 100.0 * (n_in - n_out) / n_in ELSE 0.0 END AS drop_rate,
       CAST(n_out AS BIGINT) AS n_out
FROM lineage
