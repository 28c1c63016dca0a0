WITH records AS (
    SELECT
        'customers' AS feed,
        customer_id AS master_id,
        ['customer_segment', 'region', 'signup_date', 'country', 'email', 'loyalty_card'] AS names,
        [customer_segment, region, signup_date::TEXT, country, email, loyalty_card] AS cells
    FROM typed_customers
    UNION ALL
    SELECT
        'products',
        product_id,
        ['product_name', 'product_category', 'active_flag', 'standard_unit_cost', 'list_price'],
        [
            product_name, product_category, active_flag::TEXT, standard_unit_cost::TEXT,
            list_price::TEXT
        ]
    FROM typed_products
),
differing AS (
    SELECT feed, master_id, name
    FROM (SELECT DISTINCT feed, master_id, unnest(names) AS name, unnest(cells) FROM records)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT feed, master_id, versions, raw_rows, string_agg(name, ',' ORDER BY name) AS differing_columns
FROM (
    SELECT feed, master_id, count(DISTINCT cells) AS versions, count(*) AS raw_rows
    FROM records
    GROUP BY ALL
)
JOIN differing USING (feed, master_id)
GROUP BY ALL
