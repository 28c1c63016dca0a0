SELECT
    table_name, rows_in,
    rows_in - rows_valid AS rows_rejected,
    rows_valid - rows_distinct AS rows_duplicate,
    rows_distinct - rows_out AS rows_conflicting,
    rows_out
FROM (
    SELECT
        'silver.sales',
        (SELECT count(*) FROM sales_raw),
        (SELECT count(*) FROM judged_sales WHERE valid),
        count(*), count(*)
    FROM silver_sales
    UNION ALL
    SELECT
        'silver.returns',
        (SELECT count(*) FROM returns_raw),
        (
            SELECT count(*)
            FROM typed_returns
            SEMI JOIN silver_returns USING (order_line_id, return_date, return_qty, refund_amount)
        ),
        count(*), count(*)
    FROM silver_returns
    UNION ALL
    SELECT
        'silver.customers', count(*), count(*),
        (
            SELECT count(*)
            FROM (SELECT DISTINCT * EXCLUDE (delivered_at, sent) FROM typed_customers)
        ),
        (SELECT count(*) FROM silver_customers)
    FROM customers_raw
    UNION ALL
    SELECT
        'silver.products', count(*), count(*),
        (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (delivered_at, sent) FROM typed_products)),
        (SELECT count(*) FROM silver_products)
    FROM products_raw
    UNION ALL
    SELECT 'silver.monthly_targets', count(*), count(*), count(*), count(*) FROM monthly_targets_raw
) AS counts (table_name, rows_in, rows_valid, rows_distinct, rows_out)
