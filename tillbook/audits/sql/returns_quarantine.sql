SELECT
    sent.*,
    concat_ws(
        ',',
        if(sales_rows IS NULL, 'unknown_line', NULL),
        if(sales_rows > 0 AND units_sold IS NULL, 'sale_rejected', NULL),
        if(return_qty IS NULL, 'qty_missing', NULL),
        if(return_qty <= 0, 'qty_not_positive', NULL),
        if(return_qty > units_sold, 'qty_above_sold', NULL),
        if(return_date IS NULL, 'date_missing', NULL),
        if(refund_amount IS NULL, 'refund_missing', NULL)
    ) AS failed_rules
FROM typed_returns
LEFT JOIN (
    SELECT order_line_id, count(*) AS sales_rows, max(units) FILTER (valid) AS units_sold
    FROM judged_sales
    GROUP BY ALL
) USING (order_line_id)
WHERE failed_rules <> ''
