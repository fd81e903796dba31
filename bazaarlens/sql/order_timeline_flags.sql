SELECT DISTINCT order_id, c1, c2, c3, c4, c5, (c1 OR c2 OR c3 OR c4 OR c5) AS any_flag FROM flags
