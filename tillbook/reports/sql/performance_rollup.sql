SELECT period_level, period_start, grouping(channel) = 1 AS all_channels, channel, $figures
FROM (
    SELECT
        unnest(['month', 'quarter', 'year', 'all']) AS period_level,
        unnest([month, date_trunc('quarter', month), date_trunc('year', month), NULL])::DATE
            AS period_start,
        *
    FROM fact_sales
)
GROUP BY period_level, period_start, ROLLUP (channel)
