WITH RECURSIVE held AS (
    SELECT *
    FROM (
        SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM customers_raw
        UNION
        SELECT customer_id, 'card', lower(trim(loyalty_card, ' ')) FROM customers_raw
    )
    WHERE customer_id IS NOT NULL AND contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
),
reach (customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM customers_raw WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.customer_id, other.customer_id
    FROM reach
    JOIN held ON held.customer_id = reached
    JOIN held AS other USING (kind, contact)
)
SELECT customer_id, min(reached) AS person_id, count(*) AS accounts FROM reach GROUP BY ALL
