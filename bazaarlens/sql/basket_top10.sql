SELECT CAST(row_number() OVER (ORDER BY n DESC, category_a, category_b) AS INTEGER) AS rank, category_a, category_b, n
FROM pairs ORDER BY n DESC, category_a, category_b LIMIT 10
