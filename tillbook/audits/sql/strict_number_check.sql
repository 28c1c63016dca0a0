SELECT feed, column_name, raw_value, count(*) AS row_count
FROM (
    SELECT 'sales', 'units', sent.units, units FROM typed_sales
    UNION ALL
    SELECT 'sales', 'unit_price', sent.unit_price, unit_price FROM typed_sales
    UNION ALL
    SELECT 'sales', 'discount_pct', sent.discount_pct, discount_pct FROM typed_sales
    UNION ALL
    SELECT 'products', 'standard_unit_cost', sent.standard_unit_cost, standard_unit_cost
    FROM typed_products
    UNION ALL
    SELECT 'products', 'list_price', sent.list_price, list_price FROM typed_products
    UNION ALL
    SELECT 'returns', 'return_qty', sent.return_qty, return_qty FROM typed_returns
    UNION ALL
    SELECT 'returns', 'refund_amount', sent.refund_amount, refund_amount FROM typed_returns
    UNION ALL
    SELECT 'monthly_targets', 'revenue_target', sent.revenue_target, revenue_target
    FROM typed_targets
    UNION ALL
    SELECT
        'monthly_targets', 'gross_margin_target_pct', sent.gross_margin_target_pct,
        gross_margin_target_pct
    FROM typed_targets
) AS cells (feed, column_name, raw_value, number)
WHERE raw_value IS NOT NULL AND number IS NULL
GROUP BY ALL
