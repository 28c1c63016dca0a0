WITH deliveries AS (
    SELECT customer_id, delivered_at FROM sales_raw
    UNION ALL SELECT customer_id, delivered_at FROM customers_raw
),
spellings AS (
    SELECT DISTINCT
        customer_id,
        ltrim(upper(trim(customer_id, ' ')), '0') AS person,
        person <> '' AND max(delivered_at) OVER (PARTITION BY person) < '2024-01-01' AS expired
    FROM deliveries
),
stored (table_name, customer_id, net_revenue) AS (
    SELECT 'gold.fact_sales', customer_id, net_revenue FROM fact_sales
    UNION ALL SELECT 'silver.sales', customer_id, NULL FROM silver_sales
    UNION ALL SELECT 'bronze.sales', customer_id, NULL FROM sales_raw
    UNION ALL SELECT 'silver.customers', customer_id, NULL FROM silver_customers
    UNION ALL SELECT 'bronze.customers', customer_id, NULL FROM customers_raw
)
SELECT
    table_name,
    if(expired, NULL, stored.customer_id) AS customer_id,
    count(*) AS row_count,
    sum(net_revenue) AS net_revenue
FROM stored
LEFT JOIN spellings USING (customer_id)
WHERE expired IS NOT TRUE OR table_name NOT LIKE '%.customers'
GROUP BY ALL
