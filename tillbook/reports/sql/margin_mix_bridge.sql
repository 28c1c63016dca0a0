WITH yearly AS (
    SELECT
        year(order_date)::INTEGER AS order_year, channel, product_category,
        sum(net_revenue) AS revenue, sum(gross_profit) AS profit
    FROM fact_sales
    WHERE standard_unit_cost IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT
        coalesce(this.order_year, last.order_year + 1) AS order_year,
        coalesce(this.channel, last.channel) AS channel,
        coalesce(this.product_category, last.product_category) AS product_category,
        coalesce(last.revenue, 0) AS revenue_0, coalesce(last.profit, 0) AS profit_0,
        coalesce(this.revenue, 0) AS revenue_1, coalesce(this.profit, 0) AS profit_1
    FROM yearly AS this
    FULL JOIN yearly AS last
        ON this.order_year = last.order_year + 1
        AND this.channel IS NOT DISTINCT FROM last.channel
        AND this.product_category IS NOT DISTINCT FROM last.product_category
),
totalled AS (
    SELECT
        *,
        sum(revenue_0) OVER whole AS total_0,
        sum(revenue_1) OVER whole AS total_1,
        sum(profit_0) OVER whole / total_0 AS channel_margin
    FROM paired
    WINDOW whole AS (PARTITION BY order_year, channel)
)
SELECT
    order_year, channel, product_category,
    revenue_0 / total_0 AS prior_share,
    revenue_1 / total_1 AS share,
    profit_0 / nullif(revenue_0, 0) AS prior_margin,
    profit_1 / nullif(revenue_1, 0) AS margin,
    coalesce((share - prior_share) * (prior_margin - channel_margin), 0) AS mix_effect,
    profit_1 / total_1 - profit_0 / total_0 - (share - prior_share) * channel_margin - mix_effect
        AS rate_effect
FROM totalled
WHERE total_0 > 0 AND total_1 > 0
