SELECT
    report_date, channel, revenue_target,
    coalesce(sum(revenue) FILTER (order_date = report_date), 0) AS net_revenue,
    coalesce(sum(revenue) FILTER (order_date <= report_date), 0) AS month_to_date,
    revenue_target::DOUBLE * day(report_date) / day(last_day(report_date)) AS target_to_date,
    month_to_date / target_to_date AS pace
FROM (
    SELECT *, month + unnest(range(day(last_day(month))))::INTEGER AS report_date FROM revenue_plan
)
LEFT JOIN (
    SELECT month, channel, order_date, sum(net_revenue) AS revenue FROM fact_sales GROUP BY ALL
) USING (month, channel)
GROUP BY report_date, channel, revenue_target
