SELECT
    * EXCLUDE (buyers),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // buyers)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // buyers)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // buyers)::INTEGER AS monetary_score
FROM (
    SELECT
        customer_id,
        (DATE '2026-01-01' - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS orders,
        sum(net_revenue) AS net_revenue,
        count(*) OVER () AS buyers
    FROM fact_sales
    WHERE customer_id IS NOT NULL AND order_date < DATE '2026-01-01'
    GROUP BY customer_id
)
