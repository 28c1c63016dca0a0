WITH children (relation, id) AS (
    SELECT 'sales.product_id', product_id FROM sales_raw
    UNION ALL SELECT 'sales.customer_id', customer_id FROM sales_raw
    UNION ALL SELECT 'returns.order_line_id', order_line_id FROM returns_raw
),
parents (relation, id) AS (
    SELECT 'sales.product_id', product_id FROM products_raw
    UNION SELECT 'sales.customer_id', customer_id FROM customers_raw
    UNION SELECT 'returns.order_line_id', order_line_id FROM sales_raw
),
orphans AS (
    SELECT
        relation, id AS orphan_id, count(*) AS row_count,
        nullif(ltrim(upper(trim(id, ' ')), '0'), '') AS loose
    FROM children
    ANTI JOIN parents USING (relation, id)
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT
    relation, orphan_id, row_count,
    count(id) AS candidates,
    if(count(id) = 1, min(id), NULL) AS suggested_id
FROM orphans
LEFT JOIN (SELECT *, ltrim(upper(trim(id, ' ')), '0') AS loose FROM parents) USING (relation, loose)
GROUP BY ALL
