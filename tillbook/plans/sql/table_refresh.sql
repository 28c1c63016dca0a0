SELECT 'gold.fact_sales' AS table_name, count(*) AS row_count, sum(net_revenue) AS net_revenue
FROM fact_sales
UNION ALL
SELECT 'gold.monthly_channel_performance', count(*), sum(net_revenue)
FROM $job(gold_monthly_channel_performance)
UNION ALL SELECT 'bronze.sales', count(*), NULL FROM sales_raw
UNION ALL SELECT 'bronze.customers', count(*), NULL FROM customers_raw
UNION ALL SELECT 'bronze.products', count(*), NULL FROM products_raw
UNION ALL SELECT 'bronze.returns', count(*), NULL FROM returns_raw
UNION ALL SELECT 'bronze.monthly_targets', count(*), NULL FROM monthly_targets_raw
UNION ALL SELECT 'silver.sales', count(*), NULL FROM silver_sales
UNION ALL SELECT 'silver.customers', count(*), NULL FROM silver_customers
UNION ALL SELECT 'silver.products', count(*), NULL FROM silver_products
UNION ALL SELECT 'silver.returns', count(*), NULL FROM silver_returns
UNION ALL SELECT 'silver.monthly_targets', count(*), NULL FROM silver_monthly_targets
