SELECT step, CAST(n_in - n_out AS BIGINT) AS n_dropped, CAST(n_out AS BIGINT) AS n_out,
       CAST(row_number() OVER (ORDER BY n_in - n_out, step) AS INTEGER) AS position
FROM lineage
