SELECT * EXCLUDE (sent, valid)
FROM judged_sales
WHERE valid AND order_line_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_line_id
    ORDER BY
        delivered_at DESC, units DESC, unit_price DESC, discount_pct DESC, order_date DESC,
        order_id DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
        channel DESC NULLS LAST, currency DESC NULLS LAST
) = 1
