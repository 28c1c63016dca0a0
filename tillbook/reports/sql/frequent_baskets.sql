WITH members AS (
    SELECT *, count(DISTINCT order_id) OVER () AS total, greatest(5, total / 20000) AS needed
    FROM (SELECT DISTINCT order_id, product_id FROM silver_sales)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
twos AS (
    SELECT order_id, [first.product_id, members.product_id] AS items, members.total
    FROM members AS first
    JOIN members USING (order_id)
    WHERE first.product_id < members.product_id
    QUALIFY count(*) OVER (PARTITION BY items) >= members.needed
),
threes AS (
    SELECT order_id, list_append(items, product_id) AS grown, members.total
    FROM twos
    JOIN members USING (order_id)
    WHERE items[2] < product_id
    QUALIFY count(*) OVER (PARTITION BY grown) >= needed
),
fours AS (
    SELECT order_id, list_append(grown, product_id) AS items, members.total
    FROM threes
    JOIN members USING (order_id)
    WHERE grown[3] < product_id
    QUALIFY count(*) OVER (PARTITION BY items) >= needed
)
SELECT
    items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
    len(items)::INTEGER AS set_size,
    count(*) AS orders,
    orders / total AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY items, total
