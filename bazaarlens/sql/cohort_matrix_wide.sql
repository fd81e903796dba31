SELECT first_month,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 0), 0.0) AS m00,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 1), 0.0) AS m01,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 2), 0.0) AS m02,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 3), 0.0) AS m03,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 4), 0.0) AS m04,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 5), 0.0) AS m05,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 6), 0.0) AS m06,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 7), 0.0) AS m07,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 8), 0.0) AS m08,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 9), 0.0) AS m09,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 10), 0.0) AS m10,
  coalesce(max(retention_pct) FILTER (WHERE cohort_index = 11), 0.0) AS m11
FROM coh GROUP BY first_month
