SELECT month, product_category, $figures FROM fact_sales GROUP BY month, product_category
