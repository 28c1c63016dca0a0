WITH latest AS (
    SELECT DISTINCT
        * EXCLUDE (delivered_at, sent),
        min(delivered_at) OVER (PARTITION BY customer_id) AS first_delivered_at,
        max(delivered_at) OVER (PARTITION BY customer_id) AS last_delivered_at
    FROM typed_customers
    WHERE customer_id IS NOT NULL
    QUALIFY delivered_at = last_delivered_at
)
SELECT
    customer_id, customer_segment, region, signup_date, country, email, loyalty_card,
    conflicted, first_delivered_at, last_delivered_at
FROM (
    SELECT customer_id, first_delivered_at, last_delivered_at, count(*) > 1 AS conflicted
    FROM latest
    GROUP BY ALL
)
LEFT JOIN (SELECT *, false AS conflicted FROM latest)
    USING (customer_id, first_delivered_at, last_delivered_at, conflicted)
