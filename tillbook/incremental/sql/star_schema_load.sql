WITH mentions AS (
    SELECT
        'product' AS dimension, product_id AS member_id, delivered_at, product_category AS label,
        to_json((product_name, product_category, active_flag, standard_unit_cost, list_price))
            AS record
    FROM typed_products
    UNION ALL
    SELECT
        'customer', customer_id, delivered_at, customer_segment,
        to_json((customer_segment, region, signup_date, country, email, loyalty_card))
    FROM typed_customers
    UNION ALL
    SELECT unnest(['product', 'customer']), unnest([product_id, customer_id]), delivered_at, NULL, NULL
    FROM judged_sales
    WHERE valid
    UNION ALL
    SELECT unnest(['product', 'customer']), NULL, TIMESTAMP '-infinity', NULL, NULL
),
loads AS (
    SELECT
        dimension, member_id, is_first,
        CASE
            WHEN member_id IS NULL THEN 'no_id'
            WHEN count(DISTINCT record) = 1 THEN 'known'
            WHEN count(DISTINCT record) > 1 THEN 'conflict'
            ELSE 'inferred'
        END AS status,
        min(label) AS label
    FROM (SELECT *, unnest([true, false]) AS is_first FROM mentions)
    WHERE NOT is_first OR delivered_at < TIMESTAMP '2025-10-01'
    GROUP BY dimension, member_id, is_first
),
sales AS (
    SELECT dimension, member_id, count(*) AS lines, sum(net_revenue) AS net_revenue
    FROM (
        SELECT
            unnest(['product', 'customer']) AS dimension,
            unnest([product_id, customer_id]) AS member_id,
            net_revenue
        FROM fact_sales
    )
    GROUP BY ALL
)
SELECT
    now.dimension, now.member_id,
    row_number() OVER (
        PARTITION BY now.dimension ORDER BY earlier.status IS NULL, now.member_id NULLS FIRST
    ) - 1 AS member_key,
    now.status,
    if(now.status = 'known', now.label, NULL) AS label,
    if(earlier.status IS NULL, NULL, member_key) AS first_key,
    earlier.status AS first_status,
    coalesce(lines, 0) AS lines,
    coalesce(net_revenue, 0) AS net_revenue
FROM loads AS now
LEFT JOIN (SELECT * FROM loads WHERE is_first) AS earlier
    ON earlier.dimension = now.dimension AND earlier.member_id IS NOT DISTINCT FROM now.member_id
LEFT JOIN sales
    ON sales.dimension = now.dimension AND sales.member_id IS NOT DISTINCT FROM now.member_id
WHERE NOT now.is_first
