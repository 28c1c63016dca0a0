SELECT
    order_line_id,
    count(*) AS versions,
    min(units) AS min_units,
    max(units) AS max_units,
    min(unit_price) AS min_unit_price,
    max(unit_price) AS max_unit_price,
    sum(net_revenue) AS net_revenue,
    (max(refund_amount) * (count(*) - 1))::DECIMAL(38, 2) AS excess_refund
FROM fact_sales
WHERE order_line_id IS NOT NULL
GROUP BY ALL
HAVING versions > 1
