SELECT order_id, order_purchase_timestamp,
  list_filter([CASE WHEN c1 THEN 'c1' END, CASE WHEN c2 THEN 'c2' END, CASE WHEN c3 THEN 'c3' END,
               CASE WHEN c4 THEN 'c4' END, CASE WHEN c5 THEN 'c5' END], lambda x: x IS NOT NULL) AS flags
FROM flags
