SELECT
    month, channel, currency,
    count(*) AS lines,
    sum(gross_revenue) AS gross_revenue,
    sum(discount_amount) AS discount_amount,
    sum(refund_amount) AS refund_amount,
    sum(net_revenue) AS net_revenue,
    count(*) OVER cell AS currencies,
    sum(net_revenue) / nullif(sum(sum(net_revenue)) OVER cell, 0) AS revenue_share
FROM fact_sales
GROUP BY month, channel, currency
WINDOW cell AS (PARTITION BY month, channel)
