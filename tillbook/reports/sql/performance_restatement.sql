WITH sales AS (
    SELECT * EXCLUDE (delivered_at, sent, valid), min(delivered_at) AS arrived
    FROM judged_sales
    WHERE valid
    GROUP BY ALL
),
returns AS (
    SELECT * EXCLUDE (delivered_at, sent), min(delivered_at) AS arrived
    FROM typed_returns
    WHERE return_qty > 0 AND return_date IS NOT NULL AND refund_amount IS NOT NULL
    GROUP BY ALL
),
closed_lines AS (
    SELECT
        month, channel, order_id,
        (units::DECIMAL(19, 0) * unit_price * (1 - discount_pct))::DECIMAL(38, 10) AS sold,
        (
            SELECT coalesce(sum(refund_amount), 0)
            FROM returns
            WHERE returns.order_line_id = line.order_line_id
                AND returns.arrived < line.closes
                AND return_qty <= (
                    SELECT max(units)
                    FROM sales
                    WHERE sales.order_line_id = line.order_line_id AND sales.arrived < line.closes
                )
        ) AS refunded
    FROM (
        SELECT
            *,
            date_trunc('month', order_date)::DATE AS month,
            month + INTERVAL '1 month 5 days' AS closes
        FROM sales
    ) AS line
    WHERE arrived < closes
)
SELECT
    month, channel,
    coalesce(sum(sold - refunded) FILTER (closed), 0) AS closed_net_revenue,
    sum(if(closed, -sold, sold)) AS late_sales,
    sum(if(closed, -refunded, refunded)) AS late_refunds,
    sum(sold - refunded) FILTER (NOT closed) AS net_revenue,
    count(DISTINCT order_id) FILTER (closed) AS closed_orders,
    count(DISTINCT order_id) AS orders
FROM (
    SELECT *, true AS closed FROM closed_lines
    UNION ALL
    SELECT month, channel, order_id, sales_net_revenue, refund_amount, false FROM fact_sales
)
GROUP BY ALL
