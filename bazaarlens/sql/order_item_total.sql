SELECT order_id, item_amount, CAST(n_item_rows AS BIGINT) AS n_item_rows FROM it
