WITH grid AS (
    SELECT month, channel, unnest(range(13))::INTEGER AS age_months, units_sold
    FROM (SELECT month, channel, sum(units)::BIGINT AS units_sold FROM fact_sales GROUP BY ALL)
),
pairs AS (
    SELECT
        date_trunc('month', order_date) AS order_month,
        channel AS order_channel,
        least(greatest(date_diff('month', order_date, return_date), 0), 12) AS age,
        sum(return_qty) AS quantity,
        sum(refund_amount) AS refund
    FROM silver_returns
    JOIN silver_sales USING (order_line_id)
    GROUP BY ALL
)
SELECT
    grid.*,
    coalesce(quantity, 0)::BIGINT AS returned_qty,
    coalesce(refund, 0) AS refund_amount,
    (sum(returned_qty) OVER (PARTITION BY month, channel ORDER BY age_months))::BIGINT
        AS cumulative_qty,
    cumulative_qty / units_sold AS cumulative_rate
FROM grid
LEFT JOIN pairs
    ON order_month = month AND order_channel IS NOT DISTINCT FROM channel AND age = age_months
