, st AS (SELECT count(*) AS n, stddev_samp(payment_value) AS s, min(payment_value) AS lo, max(payment_value) AS hi FROM pv),
bw AS (SELECT n, s * pow(n, -0.2) AS h, lo, hi FROM st WHERE n >= 2 AND s > 0),
grid AS (SELECT CAST(g.i AS INTEGER) AS grid_index, lo + (hi - lo) * g.i / 199.0 AS x FROM bw, range(200) g(i))
SELECT grid_index, x, sum(exp(-(x - payment_value) * (x - payment_value) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid, bw, pv GROUP BY grid_index, x, n, h
