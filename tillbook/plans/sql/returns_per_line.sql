SELECT DISTINCT order_line_id, returned_qty, refund_amount FROM fact_sales WHERE returned_qty > 0
