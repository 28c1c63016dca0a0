SELECT
    day.channel, day.order_date,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) FILTER (first_date >= day.order_date - 27) AS new_customers,
    count(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT channel, order_date FROM silver_sales) AS day
JOIN (
    SELECT *, min(order_date) OVER (PARTITION BY channel, customer_id) AS first_date
    FROM silver_sales
) AS sale
    ON sale.channel IS NOT DISTINCT FROM day.channel
    AND sale.order_date BETWEEN day.order_date - 27 AND day.order_date
GROUP BY day.channel, day.order_date
