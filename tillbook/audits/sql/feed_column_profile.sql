-- Each feed gets one row of nulls, which is not counted, so that an empty feed keeps its columns.
WITH cells AS (
    SELECT 'sales' AS feed, *
    FROM (FROM sales_raw UNION ALL BY NAME SELECT NULL AS delivered_at)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))
    UNION ALL
    SELECT 'customers', *
    FROM (FROM customers_raw UNION ALL BY NAME SELECT NULL AS delivered_at)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))
    UNION ALL
    SELECT 'products', *
    FROM (FROM products_raw UNION ALL BY NAME SELECT NULL AS delivered_at)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))
    UNION ALL
    SELECT 'returns', *
    FROM (FROM returns_raw UNION ALL BY NAME SELECT NULL AS delivered_at)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))
    UNION ALL
    SELECT 'monthly_targets', *
    FROM (FROM monthly_targets_raw UNION ALL BY NAME SELECT NULL AS delivered_at)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))
)
SELECT
    feed, column_name,
    count(delivered_at) AS row_count,
    row_count - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY copies DESC, cell) AS top_value,
    max(copies) AS top_count
FROM (SELECT *, count(cell) OVER (PARTITION BY feed, column_name, cell) AS copies FROM cells)
GROUP BY feed, column_name
