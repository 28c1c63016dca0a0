SELECT
    month, channel,
    count(*) FILTER (NOT is_target) AS lines,
    count(*) FILTER (is_target) AS target_rows,
    CASE
        WHEN month IS NULL OR channel IS NULL THEN 'incomplete_key'
        WHEN target_rows = 0 THEN 'no_target'
        WHEN channel IN ('store', 'market place') THEN 'needs_alias'
        WHEN lines = 0 THEN 'no_sales'
        WHEN count(DISTINCT (revenue, margin)) FILTER (is_target) > 1 THEN 'conflicting_targets'
        WHEN target_rows > 1 THEN 'repeated_target'
        WHEN max(revenue) IS NULL OR max(margin) IS NULL OR max(revenue) <= 0 THEN 'unusable_target'
        ELSE 'ok'
    END AS status
FROM (
    SELECT month, lower(trim(channel, ' ')), true, revenue_target, gross_margin_target_pct
    FROM silver_monthly_targets
    UNION ALL
    SELECT date_trunc('month', order_date)::DATE, channel, false, NULL, NULL FROM silver_sales
) AS both_sides (month, channel, is_target, revenue, margin)
GROUP BY month, channel
