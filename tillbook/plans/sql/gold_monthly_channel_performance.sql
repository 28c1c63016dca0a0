SELECT
    actual.*, revenue_target, gross_margin_target_pct,
    $quotient(net_revenue, revenue_target, 8) AS revenue_target_attainment,
    (gross_margin - gross_margin_target_pct)::DECIMAL(38, 6) AS gross_margin_variance
FROM $job(monthly_totals) AS actual
LEFT JOIN silver_monthly_targets AS target
    ON target.month = actual.month AND lower(trim(target.channel, ' ')) = actual.channel
