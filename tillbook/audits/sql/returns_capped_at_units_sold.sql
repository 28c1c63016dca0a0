WITH RECURSIVE numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY order_line_id
            ORDER BY return_date, return_qty, refund_amount, return_reason NULLS FIRST
        ) AS return_no
    FROM silver_returns
),
decided (order_line_id, return_no, accepted, units_left) AS (
    SELECT order_line_id, 0::BIGINT, false, max(units) FROM silver_sales GROUP BY order_line_id
    UNION ALL
    SELECT
        next.order_line_id, next.return_no, return_qty <= units_left,
        units_left - if(return_qty <= units_left, return_qty, 0)
    FROM decided
    JOIN numbered AS next
        ON next.order_line_id = decided.order_line_id AND next.return_no = decided.return_no + 1
)
SELECT * FROM numbered JOIN decided USING (order_line_id, return_no)
