SELECT stage, CAST(floor(micros / 86400000000.0) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS n_orders FROM stages GROUP BY 1, 2
