SELECT
    * EXCLUDE (delivered_at, sent, valid),
    count(*) AS copies,
    count(DISTINCT [
        sent.order_date, sent.channel, sent.units, sent.unit_price, sent.discount_pct, sent.currency
    ]) AS spellings,
    min(delivered_at) AS first_delivered_at,
    max(delivered_at) AS last_delivered_at
FROM judged_sales
WHERE valid
GROUP BY ALL
HAVING copies > 1
