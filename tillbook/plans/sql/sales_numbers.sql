SELECT
    order_line_id,
    sent.units AS raw_units,
    sent.unit_price AS raw_unit_price,
    sent.discount_pct AS raw_discount_pct,
    units, unit_price, discount_pct
FROM typed_sales
