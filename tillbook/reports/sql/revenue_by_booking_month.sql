SELECT
    month, channel,
    sum(sold) AS sales_net_revenue,
    sum(by_order) AS refunds_by_order_month,
    sum(by_return) AS refunds_by_return_month,
    sales_net_revenue - refunds_by_order_month AS net_revenue,
    sales_net_revenue - refunds_by_return_month AS booked_net_revenue
FROM (
    SELECT month, channel, sales_net_revenue, refund_amount, 0 FROM fact_sales
    UNION ALL
    SELECT date_trunc('month', return_date)::DATE, channel, 0, 0, refund_amount
    FROM silver_returns
    JOIN silver_sales USING (order_line_id)
) AS bookings (month, channel, sold, by_order, by_return)
GROUP BY month, channel
