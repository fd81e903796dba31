SELECT customer_unique_id, purchase_month, first_month, cohort_index FROM ufm
