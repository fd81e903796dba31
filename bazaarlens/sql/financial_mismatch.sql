SELECT order_id, item_amount, pay_amount, diff FROM mm
