SELECT
    order_id,
    min(order_date) AS order_date,
    if(count(DISTINCT channel) = 1, max(channel), NULL) AS channel,
    if(count(DISTINCT customer_id) = 1, max(customer_id), NULL) AS customer_id,
    count(*) AS lines,
    count(DISTINCT product_id) AS products,
    sum(units)::BIGINT AS units,
    sum(returned_qty)::BIGINT AS returned_qty,
    sum(gross_revenue) AS gross_revenue,
    sum(discount_amount) AS discount_amount,
    sum(refund_amount) AS refund_amount,
    sum(net_revenue) AS net_revenue,
    sum(gross_profit) AS gross_profit,
    count(standard_unit_cost) = count(*) AS cost_complete,
    CASE
        WHEN sum(returned_qty) = 0 THEN 'none'
        WHEN bool_or(net_units > 0) THEN 'partial'
        ELSE 'full'
    END AS return_status
FROM fact_sales
WHERE order_id IS NOT NULL
GROUP BY order_id
