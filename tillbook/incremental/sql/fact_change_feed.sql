WITH old_fact AS (SELECT * FROM $fact_where(delivered_at < TIMESTAMP '2025-10-01'))
SELECT
    CASE
        WHEN NOT is_new THEN 'update_before'
        WHEN count(*) OVER same_sale = 2 THEN 'update_after'
        ELSE 'insert'
    END AS change_type,
    * EXCLUDE (is_new)
FROM (
    SELECT true AS is_new, * FROM (SELECT * FROM fact_sales EXCEPT SELECT * FROM old_fact)
    UNION ALL
    SELECT false, * FROM (SELECT * FROM old_fact EXCEPT SELECT * FROM fact_sales)
)
WINDOW same_sale AS (
    PARTITION BY
        order_line_id, order_id, customer_id, product_id, order_date, channel, units, unit_price,
        discount_pct, currency
)
