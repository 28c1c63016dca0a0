WITH numbers AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(
            sent.order_date,
            '^ *(\d{1,4})[./-](\d{1,2})[./-](\d{1,4})(?:[ T]\d\d:\d\d(?::\d\d)?)? *$',
            ['a', 'b', 'c']
        ) AS STRUCT(a INTEGER, b INTEGER, c INTEGER)) AS n
    FROM judged_sales
    WHERE NOT valid
),
split AS (
    SELECT
        *,
        [
            TRY_CAST(if(ymd[1] < 100, 2000, 0) + ymd[1] || '-' || ymd[2] || '-' || ymd[3] AS DATE)
            FOR ymd IN [[n.a, n.b, n.c], [n.c, n.b, n.a], [n.c, n.a, n.b]]
        ] AS readings,
        list_distinct(readings) AS days,
        [day FOR day IN days IF day <= delivered_at::DATE] AS past,
        [day FOR day IN past IF delivered_at::DATE - day <= 31] AS near
    FROM numbers
),
mended AS (
    SELECT
        order_line_id, order_id, customer_id, product_id,
        coalesce(
            order_date,
            CASE 1 WHEN len(days) THEN days WHEN len(past) THEN past WHEN len(near) THEN near END[1]
        ) AS order_date,
        channel,
        coalesce(units, TRY_CAST(regexp_extract(sent.units, '^ *(\d+)[.,]00? *$', 1) AS INTEGER))
            AS units,
        coalesce(unit_price, TRY_CAST(
            replace(regexp_extract(sent.unit_price, '^ *(\d+([.,]\d\d?)?) *[€$£]? *$', 1), ',', '.')
            AS DECIMAL(10, 2)
        )) AS unit_price,
        discount_pct, currency,
        bool_or(split.order_date IS NULL) AS order_date_mended,
        bool_or(split.units IS NULL) AS units_mended,
        bool_or(split.unit_price IS NULL) AS unit_price_mended
    FROM split
    GROUP BY ALL
)
SELECT
    * EXCLUDE (order_date_mended, units_mended, unit_price_mended),
    (units::DECIMAL(19, 0) * unit_price * (1 - discount_pct))::DECIMAL(37, 10) AS sales_net_revenue,
    order_date_mended, units_mended, unit_price_mended
FROM mended
ANTI JOIN silver_sales USING (order_line_id)
WHERE order_date IS NOT NULL AND units > 0 AND unit_price > 0 AND discount_pct BETWEEN 0 AND 1
