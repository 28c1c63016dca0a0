SELECT
    order_id,
    count(*) AS lines,
    count(DISTINCT [order_date]) AS dates,
    count(DISTINCT [channel]) AS channels,
    count(DISTINCT [currency]) AS currencies,
    count(DISTINCT [customer_id]) AS customers,
    count(DISTINCT (date_trunc('month', order_date), channel)) AS report_groups
FROM silver_sales
WHERE order_id IS NOT NULL
GROUP BY ALL
HAVING greatest(dates, channels, currencies, customers) > 1
