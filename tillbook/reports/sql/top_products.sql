SELECT
    month, channel,
    (row_number() OVER (PARTITION BY month, channel ORDER BY net_revenue DESC, product_id))::INTEGER
        AS revenue_rank,
    product_id, product_category, net_revenue, net_units,
    net_revenue / nullif(total, 0) AS revenue_share
FROM (
    SELECT
        month, channel, product_id, product_category,
        sum(net_revenue) AS net_revenue,
        sum(net_units)::BIGINT AS net_units,
        sum(sum(net_revenue)) OVER (PARTITION BY month, channel) AS total
    FROM fact_sales
    GROUP BY month, channel, product_id, product_category
)
WHERE product_id IS NOT NULL
QUALIFY revenue_rank <= 10
