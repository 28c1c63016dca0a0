SELECT
    product_id, product.product_category, active_flag, list_price,
    count(units) AS lines,
    coalesce(sum(units), 0)::BIGINT AS units,
    coalesce(sum(returned_qty), 0)::BIGINT AS returned_qty,
    coalesce(sum(net_revenue), 0) AS net_revenue,
    sum(gross_profit) AS gross_profit,
    max(order_date) AS last_order_date,
    sum(returned_qty) / sum(units) AS unit_return_rate,
    sum(sales_net_revenue) / nullif(sum(units) * list_price, 0) AS price_realisation
FROM silver_products AS product
LEFT JOIN fact_sales USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, product.product_category, active_flag, list_price
