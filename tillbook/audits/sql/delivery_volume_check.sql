WITH deliveries AS (
    SELECT feed, time_bucket(INTERVAL 6 HOUR, delivered_at) AS slot
    FROM (
        SELECT 'sales' AS feed, delivered_at FROM sales_raw
        UNION ALL SELECT 'customers', delivered_at FROM customers_raw
        UNION ALL SELECT 'products', delivered_at FROM products_raw
        UNION ALL SELECT 'returns', delivered_at FROM returns_raw
    )
),
calendar AS (
    SELECT
        feed,
        max(deliveries.slot) AS last_slot,
        unnest(generate_series(
            min(deliveries.slot)::DATE::TIMESTAMP, (SELECT max(slot) FROM deliveries), INTERVAL 6 HOUR
        )) AS slot
    FROM deliveries
    GROUP BY feed
),
counts AS (
    SELECT
        feed,
        slot::DATE AS delivery_date,
        hour(slot)::INTEGER AS from_hour,
        count(deliveries.slot) AS row_count,
        min(slot) <= max(last_slot) AS running
    FROM calendar
    LEFT JOIN deliveries USING (feed, slot)
    GROUP BY feed, delivery_date, ROLLUP (from_hour)
    HAVING from_hour IS NOT NULL OR count(DISTINCT slot) = 4
),
recent AS (
    SELECT
        *,
        if(count(*) OVER weeks >= 4 AND bool_and(running) OVER weeks, median(row_count) OVER weeks, NULL)
            AS middle
    FROM counts
    WINDOW weeks AS (
        PARTITION BY feed, from_hour, dayofweek(delivery_date)
        ORDER BY delivery_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    feed, delivery_date, from_hour, row_count,
    last_value(middle IGNORE NULLS)
        OVER (PARTITION BY feed, from_hour, dayofweek(delivery_date) ORDER BY delivery_date)
        AS usual_rows,
    CASE
        WHEN usual_rows IS NULL THEN 'unknown'
        WHEN row_count = 0 AND usual_rows > 16 THEN 'missing'
        WHEN row_count < least(usual_rows / 1.5, usual_rows - 4 * sqrt(usual_rows)) THEN 'low'
        WHEN usual_rows < least(row_count / 1.5, row_count - 4 * sqrt(row_count)) THEN 'high'
        ELSE 'normal'
    END AS status
FROM recent
