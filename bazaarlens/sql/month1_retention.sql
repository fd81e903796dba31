SELECT CAST(n_first AS BIGINT) AS n_first, CAST(n_month1 AS BIGINT) AS n_month1,
       CASE WHEN n_first > 0 THEN 100.0 * n_month1 / n_first ELSE 0.0 END AS month1_pct
FROM (SELECT coalesce(sum(n_users) FILTER (WHERE cohort_index = 0), 0) AS n_first,
             coalesce(sum(n_users) FILTER (WHERE cohort_index = 1), 0) AS n_month1 FROM coh)
