SELECT * FROM $fact_where(delivered_at < '2024-11-01' OR delivered_at >= '2024-12-01')
