SELECT * FROM fact_sales WHERE month BETWEEN DATE '2025-07-01' AND DATE '2025-09-01'
UNION ALL
SELECT *
FROM $fact_where(delivered_at < TIMESTAMP '2025-10-01')
WHERE month NOT BETWEEN DATE '2025-07-01' AND DATE '2025-09-01'
