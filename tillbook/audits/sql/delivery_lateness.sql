SELECT
    feed,
    date_trunc('month', delivered_at)::DATE AS delivery_month,
    count(*) AS row_count,
    count(*) FILTER (delay > 1) AS late_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_days,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay_days,
    max(delay) AS max_delay_days
FROM (
    SELECT 'sales', delivered_at, (delivered_at::DATE - order_date)::INTEGER FROM typed_sales
    UNION ALL
    SELECT 'returns', delivered_at, (delivered_at::DATE - return_date)::INTEGER FROM typed_returns
) AS delays (feed, delivered_at, delay)
WHERE delay IS NOT NULL
GROUP BY feed, delivery_month
