SELECT
    channel,
    CASE
        WHEN discount_pct > 0.5 THEN 'over_50'
        WHEN discount_pct > 0.3 THEN 'to_50'
        WHEN discount_pct > 0.2 THEN 'to_30'
        WHEN discount_pct > 0.1 THEN 'to_20'
        WHEN discount_pct > 0 THEN 'to_10'
        ELSE 'none'
    END AS discount_band,
    count(*) AS lines,
    count(*) FILTER (gross_profit < 0) AS loss_lines,
    sum(discount_amount) AS discount_amount,
    $figures
FROM fact_sales
GROUP BY channel, discount_band
