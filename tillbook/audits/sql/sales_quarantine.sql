SELECT
    sent.*,
    concat_ws(
        ',',
        if(order_date IS NULL, 'date_missing', NULL),
        if(units IS NULL, 'units_missing', NULL),
        if(units <= 0, 'units_not_positive', NULL),
        if(unit_price IS NULL, 'price_missing', NULL),
        if(unit_price <= 0, 'price_not_positive', NULL),
        if(discount_pct IS NULL, 'discount_missing', NULL),
        if(discount_pct < 0, 'discount_negative', NULL),
        if(discount_pct > 1, 'discount_above_one', NULL)
    ) AS failed_rules
FROM judged_sales
WHERE NOT valid
