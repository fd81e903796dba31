SELECT first_month, cohort_index, n_users, retention_pct FROM coh
