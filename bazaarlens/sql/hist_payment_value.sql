SELECT CAST(b * 10.0 AS DOUBLE) AS bin_lo, CAST((b + 1) * 10.0 AS DOUBLE) AS bin_hi, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT CAST(floor(round(payment_value * 100) / 1000) AS BIGINT) AS b FROM pv) GROUP BY b
