WITH monthly AS (
    SELECT month, channel, sum(net_revenue) AS revenue FROM fact_sales GROUP BY ALL
),
looking_back AS (
    SELECT
        this.month, this.channel, this.revenue AS net_revenue, earlier.revenue AS earlier_revenue,
        date_diff('month', earlier.month, this.month) AS back
    FROM monthly AS this
    JOIN monthly AS earlier ON this.channel IS NOT DISTINCT FROM earlier.channel
)
SELECT
    month, channel, net_revenue,
    coalesce(sum(earlier_revenue) FILTER (back = 1), 0) AS prior_month_revenue,
    coalesce(sum(earlier_revenue) FILTER (back = 12), 0) AS prior_year_revenue,
    (net_revenue - prior_month_revenue) / nullif(abs(prior_month_revenue), 0) AS month_growth,
    (net_revenue - prior_year_revenue) / nullif(abs(prior_year_revenue), 0) AS year_growth,
    sum(earlier_revenue) FILTER (back BETWEEN 0 AND 11) AS trailing_12m_revenue,
    net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY month), 0) AS revenue_share
FROM looking_back
GROUP BY month, channel, net_revenue
