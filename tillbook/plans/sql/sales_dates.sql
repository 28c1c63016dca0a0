SELECT order_line_id, sent.order_date AS raw_order_date, order_date FROM typed_sales
