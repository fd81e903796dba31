SELECT strftime(m.first_month, '%Y-%m') AS cohort, o.cohort_index, coalesce(c.retention_pct, 0.0) AS retention_pct
FROM (SELECT DISTINCT first_month FROM coh) m
CROSS JOIN (SELECT DISTINCT cohort_index FROM coh ORDER BY cohort_index LIMIT 12) o
LEFT JOIN coh c ON c.first_month = m.first_month AND c.cohort_index = o.cohort_index
