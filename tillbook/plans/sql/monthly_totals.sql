SELECT month, channel, $figures FROM fact_sales GROUP BY month, channel
