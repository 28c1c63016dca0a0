WITH quotes AS (
    SELECT
        upper(trim(currency, ' ')) AS code,
        try_strptime(rate_date, ['%d.%m.%Y', '%Y-%m-%d', '%Y/%m/%d'])::DATE AS day,
        TRY_CAST(regexp_extract(eur_per_unit, $decimal, 1) AS DECIMAL(10, 6)) AS quote
    FROM exchange_rates
    WHERE regexp_replace(rate_date, '\d', '9', 'g') IN ('99.99.9999', '9999-99-99', '9999/99/99')
        AND day >= DATE '0001-01-01' AND quote > 0
    QUALIFY row_number() OVER (PARTITION BY code, day ORDER BY delivered_at DESC, quote DESC) = 1
),
rated AS (
    SELECT fact_sales.*, if(currency = 'EUR', 1, quote)::DECIMAL(10, 6) AS rate
    FROM fact_sales
    ASOF LEFT JOIN quotes ON currency = code AND order_date >= day
),
converted AS (
    SELECT * REPLACE (
        round(net_revenue * rate, 2)::DECIMAL(38, 10) AS net_revenue,
        (round(net_revenue * rate, 2) - cogs)::DECIMAL(38, 8) AS gross_profit,
        if(rate IS NULL, NULL, order_id) AS order_id,
        if(rate IS NULL, NULL, net_units) AS net_units
    )
    FROM rated
),
actual AS (
    SELECT month, channel, $figures, count(*) - count(rate) AS unconverted_lines
    FROM converted
    GROUP BY month, channel
)
SELECT
    actual.* EXCLUDE (unconverted_lines), revenue_target, gross_margin_target_pct,
    $quotient(net_revenue, revenue_target, 8) AS revenue_target_attainment,
    (gross_margin - gross_margin_target_pct)::DECIMAL(38, 6) AS gross_margin_variance,
    unconverted_lines
FROM actual
LEFT JOIN silver_monthly_targets AS target
    ON target.month = actual.month AND lower(trim(target.channel, ' ')) = actual.channel
