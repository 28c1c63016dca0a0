WITH compared_years AS (
    SELECT year(order_date)::INTEGER AS order_year FROM fact_sales
    INTERSECT
    SELECT year(order_date)::INTEGER + 1 FROM fact_sales
),
products AS (
    SELECT
        order_year, product_category,
        sum(units) FILTER (year(order_date) < order_year) AS units_then,
        sum(units) FILTER (year(order_date) = order_year) AS units_now,
        sum(sales_net_revenue) FILTER (year(order_date) < order_year) AS revenue_then,
        sum(sales_net_revenue) FILTER (year(order_date) = order_year) AS revenue_now
    FROM compared_years
    JOIN fact_sales ON year(order_date) BETWEEN order_year - 1 AND order_year
    GROUP BY order_year, product_category, product_id
),
effects AS (
    SELECT
        *,
        (units_now - units_then)::BIGINT * revenue_then AS weighted_change,
        $quotient(weighted_change, units_then, 2) AS volume
    FROM products
)
SELECT
    order_year, product_category,
    coalesce(sum(revenue_then), 0) AS prior_revenue,
    coalesce(sum(volume), 0) AS volume_effect,
    coalesce(sum(revenue_now - revenue_then - volume), 0) AS price_effect,
    coalesce(sum(revenue_now) FILTER (units_then IS NULL), 0) AS new_effect,
    coalesce(-sum(revenue_then) FILTER (units_now IS NULL), 0) AS lost_effect,
    coalesce(sum(revenue_now), 0) AS revenue
FROM effects
GROUP BY ALL
