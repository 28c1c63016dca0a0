SELECT
    order_line_id, return_count, returned_qty, refund_amount, units_sold, sale_value,
    returned_qty > units_sold AS over_returned,
    refund_amount > sale_value + 0.01 * return_count AS over_refunded,
    least_refund < 0 AS negative_refund,
    first_return_date < first_order_date AS before_order
FROM (
    SELECT
        order_line_id,
        count(*) AS return_count,
        sum(return_qty)::BIGINT AS returned_qty,
        min(refund_amount) AS least_refund,
        sum(refund_amount)::DECIMAL(20, 2) AS refund_amount,
        min(return_date) AS first_return_date
    FROM silver_returns
    GROUP BY ALL
)
JOIN (
    SELECT
        order_line_id,
        max(units) AS units_sold,
        max(sales_net_revenue) AS sale_value,
        min(order_date) AS first_order_date
    FROM fact_sales
    GROUP BY ALL
) USING (order_line_id)
WHERE over_returned OR over_refunded OR negative_refund OR before_order
