WITH costs AS (
    SELECT
        product_id AS costed_id,
        standard_unit_cost AS cost,
        if(version_no = 1, DATE '-infinity', valid_from::DATE) AS first_day,
        coalesce(valid_to::DATE, DATE 'infinity') AS next_day
    FROM product_versions
),
historic AS (
    SELECT
        month, channel,
        count(*) AS lines,
        count(cost) AS lines_with_cost,
        sum(net_revenue) FILTER (cost IS NOT NULL) AS revenue_with_known_cost,
        sum(net_revenue - net_units * cost)::DECIMAL(38, 8) AS gross_profit
    FROM fact_sales
    LEFT JOIN costs ON costed_id = product_id AND first_day <= order_date AND order_date < next_day
    GROUP BY ALL
)
SELECT
    historic.*,
    $quotient(historic.gross_profit, historic.revenue_with_known_cost, 6) AS gross_margin,
    reported.gross_margin AS reported_gross_margin
FROM historic
JOIN $job(monthly_totals) AS reported
    ON reported.month = historic.month AND reported.channel IS NOT DISTINCT FROM historic.channel
