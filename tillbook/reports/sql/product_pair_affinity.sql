WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders, count(DISTINCT order_id) OVER () AS total
    FROM (SELECT DISTINCT order_id, product_id FROM silver_sales)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    pair_orders / orders_a AS confidence_a_to_b,
    pair_orders / orders_b AS confidence_b_to_a,
    confidence_a_to_b / (orders_b / a.total) AS lift
FROM members AS a
JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders, a.total
HAVING pair_orders >= 3
