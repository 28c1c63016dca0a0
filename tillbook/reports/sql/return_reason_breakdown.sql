SELECT
    product_category,
    nullif(lower(trim(regexp_replace(return_reason, '[\s\v]+', ' ', 'g'), ' ')), '') AS reason,
    count(*) AS return_count,
    sum(return_qty)::BIGINT AS returned_qty,
    sum(refund_amount)::DECIMAL(20, 2) AS refund_amount,
    returned_qty / sum(returned_qty) OVER (PARTITION BY product_category) AS share_of_units
FROM silver_returns
JOIN (SELECT order_line_id, min(product_id) AS product_id FROM silver_sales GROUP BY ALL)
    USING (order_line_id)
LEFT JOIN silver_products USING (product_id)
GROUP BY product_category, reason
