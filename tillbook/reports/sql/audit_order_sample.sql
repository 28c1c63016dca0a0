SELECT
    month, channel, order_id,
    count(*) AS lines,
    sum(net_revenue) AS net_revenue,
    count(*) OVER (PARTITION BY month, channel) AS stratum_orders,
    stratum_orders / least(stratum_orders, 25) AS weight
FROM fact_sales
WHERE order_id IS NOT NULL
GROUP BY month, channel, order_id
QUALIFY row_number() OVER (PARTITION BY month, channel ORDER BY sha256('audit:' || order_id)) <= 25
