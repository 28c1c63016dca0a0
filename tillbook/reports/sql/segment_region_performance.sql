SELECT
    year(order_date)::INTEGER AS order_year, customer_segment, region,
    count(DISTINCT customer_id) AS customers,
    $figures
FROM fact_sales
LEFT JOIN silver_customers USING (customer_id)
GROUP BY order_year, customer_segment, region
