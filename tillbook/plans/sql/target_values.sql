SELECT
    channel,
    sent.target_month AS raw_target_month,
    sent.revenue_target AS raw_revenue_target,
    sent.gross_margin_target_pct AS raw_gross_margin_target_pct,
    month AS target_month, revenue_target, gross_margin_target_pct
FROM typed_targets
