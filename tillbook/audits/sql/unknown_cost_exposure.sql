SELECT
    *,
    net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY month, channel), 0) AS revenue_share
FROM (
    SELECT
        month, channel,
        CASE
            WHEN standard_unit_cost IS NOT NULL THEN 'known'
            WHEN product_id IS NULL THEN 'no_product_id'
            WHEN product_id IN (SELECT product_id FROM silver_products) THEN 'cost_missing'
            WHEN product_id IN (SELECT product_id FROM products_raw) THEN 'master_conflict'
            ELSE 'not_in_master'
        END AS cost_status,
        count(*) AS lines,
        count(DISTINCT product_id) AS products,
        sum(net_revenue) AS net_revenue
    FROM fact_sales
    GROUP BY month, channel, cost_status
)
