SELECT category_a, category_b, n FROM pairs
