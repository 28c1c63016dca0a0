WITH expected (feed, names) AS (
    VALUES
        ('sales', [
            'order_line_id', 'order_id', 'customer_id', 'product_id', 'order_date', 'channel',
            'units', 'unit_price', 'discount_pct', 'currency'
        ]),
        ('customers', [
            'customer_id', 'customer_segment', 'region', 'signup_date', 'country', 'email',
            'loyalty_card'
        ]),
        ('products', [
            'product_id', 'product_name', 'product_category', 'active_flag', 'standard_unit_cost',
            'list_price'
        ]),
        ('returns', [
            'order_line_id', 'return_date', 'return_qty', 'refund_amount', 'return_reason'
        ]),
        ('monthly_targets', [
            'target_month', 'channel', 'revenue_target', 'gross_margin_target_pct'
        ])
),
lines AS (
    SELECT
        feed, file_name, line_no,
        regexp_full_match(line_text, '[\s\v]*') AS blank,
        regexp_replace(line_text, '^\x{FEFF}', '') AS text,
        [
            replace(regexp_replace(field, '^"(.*)"$', '\1'), '\"', '"')
            FOR field IN regexp_extract_all(',' || text, ',("(?:\\"|[^"])*"|[^,]*)', 1)
        ] AS fields
    FROM feed_lines
),
headers AS (
    SELECT feed, file_name, line_no AS header_no, text AS header, fields AS named
    FROM lines
    WHERE NOT blank
    QUALIFY line_no = min(line_no) OVER (PARTITION BY feed, file_name)
)
SELECT
    feed, file_name,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (is_data AND len(fields) < len(named)) AS short_lines,
    count(*) FILTER (is_data AND len(fields) > len(named)) AS long_lines,
    count(*) FILTER (is_data AND text = header) AS repeated_headers,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns
FROM (
    SELECT
        *,
        NOT blank AND line_no > header_no AS is_data,
        [name FOR name IN names IF NOT list_contains(coalesce(named, []), name)] AS missing,
        [name FOR name IN named IF name <> '' AND NOT list_contains(names, name)] AS extra
    FROM lines
    JOIN expected USING (feed)
    LEFT JOIN headers USING (feed, file_name)
)
GROUP BY feed, file_name, missing, extra
