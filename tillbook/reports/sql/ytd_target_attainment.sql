SELECT
    month, channel, revenue_target,
    coalesce(revenue, 0) AS net_revenue,
    sum(revenue_target) OVER so_far AS ytd_revenue_target,
    sum(net_revenue) OVER so_far AS ytd_net_revenue,
    ytd_net_revenue / ytd_revenue_target AS ytd_attainment
FROM revenue_plan
LEFT JOIN (
    SELECT month, channel, sum(net_revenue) AS revenue FROM fact_sales GROUP BY ALL
) USING (month, channel)
WINDOW so_far AS (PARTITION BY channel, year(month) ORDER BY month)
