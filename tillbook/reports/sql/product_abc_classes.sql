SELECT
    product_id, net_revenue,
    row_number() OVER best_first AS revenue_rank,
    sum(earned) OVER best_first / nullif(sum(earned) OVER (), 0) AS cumulative_share,
    CASE
        WHEN net_revenue <= 0 THEN 'C'
        WHEN sum(earned) OVER best_first - earned < 0.80 * sum(earned) OVER () THEN 'A'
        WHEN sum(earned) OVER best_first - earned < 0.95 * sum(earned) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT product_id, sum(net_revenue) AS net_revenue, greatest(sum(net_revenue), 0) AS earned
    FROM fact_sales
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
WINDOW best_first AS (ORDER BY net_revenue DESC, product_id)
