SELECT
    order_line_id, product_id, currency, order_date, unit_price,
    median(unit_price::DECIMAL(11, 3)) OVER market AS median_price,
    unit_price / median_price AS price_ratio
FROM silver_sales
WHERE product_id IS NOT NULL
WINDOW market AS (PARTITION BY product_id, currency)
QUALIFY count(*) OVER market >= 5
    AND (unit_price >= 3 * median_price OR 3 * unit_price <= median_price)
