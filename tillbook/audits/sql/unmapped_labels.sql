WITH known (column_name, label) AS (
    SELECT 'channel', unnest(['market place', 'marketplace', 'store', 'retail store'])
    UNION SELECT 'channel', lower(trim(channel, ' ')) FROM monthly_targets_raw
    UNION SELECT 'customer_segment', unnest(['new', 'returning', 'vip'])
    UNION SELECT 'region', unnest(['hh', 'hamburg', 'berlin', 'nord', 'north', 'sued', 'süd', 'west'])
    UNION
    SELECT 'product_category', unnest(['electronics', 'home', 'home & living', 'lifestyle', 'office'])
    UNION SELECT 'active_flag', unnest(['1', 'y', 'yes', '0', 'n', 'no'])
),
used AS (
    SELECT column_name, raw_value, lower(trim(raw_value, ' ')) AS form, count(*) AS row_count
    FROM (
        SELECT 'channel', channel FROM sales_raw
        UNION ALL SELECT 'customer_segment', customer_segment FROM customers_raw
        UNION ALL SELECT 'region', region FROM customers_raw
        UNION ALL SELECT 'product_category', product_category FROM products_raw
        UNION ALL SELECT 'active_flag', active_flag FROM products_raw
    ) AS cells (column_name, raw_value)
    WHERE raw_value IS NOT NULL
    GROUP BY ALL
),
-- DuckDB counts edits in bytes, so each character beyond ASCII is first given a one-byte stand-in.
compared AS (
    SELECT
        *,
        regexp_replace(form || label, '[[:ascii:]]', '', 'g') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow,
        levenshtein(translate(form, wide, narrow), translate(label, wide, narrow)) AS edits
    FROM used
    JOIN known USING (column_name)
)
SELECT
    column_name, raw_value, row_count,
    first(label ORDER BY edits, label) FILTER (edits <= 2 AND column_name <> 'active_flag')
        AS suggestion
FROM compared
GROUP BY column_name, raw_value, row_count
HAVING min(edits) > 0
