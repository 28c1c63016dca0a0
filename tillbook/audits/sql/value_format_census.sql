WITH cells (column_name, delivered_at, text, readable_as) AS (
    SELECT column_name, delivered_at, text, notation
    FROM (
        SELECT 'order_date', delivered_at, order_date FROM sales_raw
        UNION ALL SELECT 'signup_date', delivered_at, signup_date FROM customers_raw
        UNION ALL SELECT 'return_date', delivered_at, return_date FROM returns_raw
    ) AS dates (column_name, delivered_at, text)
    LEFT JOIN readable_dates USING (text)
    UNION ALL
    SELECT
        'target_month', delivered_at, sent.target_month,
        CASE
            WHEN month IS NULL THEN NULL
            WHEN contains(sent.target_month, '/') THEN 'MM/yyyy'
            ELSE 'yyyy-MM'
        END
    FROM typed_targets
    UNION ALL
    SELECT
        'discount_pct', delivered_at, sent.discount_pct,
        CASE
            WHEN discount_pct IS NULL THEN NULL
            WHEN contains(sent.discount_pct, '%') THEN 'percent'
            WHEN contains(sent.discount_pct, ',') THEN 'comma_fraction'
            ELSE 'fraction'
        END
    FROM typed_sales
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name, delivery_month) AS share
FROM (
    SELECT
        column_name,
        date_trunc('month', delivered_at)::DATE AS delivery_month,
        if(text IS NULL, 'missing', coalesce(readable_as, 'unreadable')) AS notation,
        count(*) AS row_count
    FROM cells
    GROUP BY ALL
)
