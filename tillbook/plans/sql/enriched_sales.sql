SELECT * EXCLUDE (
    gross_revenue, discount_amount, sales_net_revenue, net_revenue, net_units, cogs, gross_profit,
    month
)
FROM fact_sales
