WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM $job(product_pair_affinity)
    WHERE pair_orders >= 0.03 * (orders_a + orders_b - pair_orders)
),
reach (product_id, reached) AS (
    SELECT product_id, partner FROM links
    UNION
    SELECT reach.product_id, partner FROM reach JOIN links ON links.product_id = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size, links
FROM reach
JOIN (SELECT product_id, count(*) AS links FROM links GROUP BY ALL) USING (product_id)
GROUP BY ALL
