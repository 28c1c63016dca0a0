WITH members AS (
    SELECT
        customer_id,
        date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM silver_customers
    WHERE customer_id IS NOT NULL
),
activity AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, month)::INTEGER AS months_since_signup,
        cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        active_customers / cohort_size AS retention,
        sum(net_revenue) AS net_revenue
    FROM fact_sales
    JOIN members USING (customer_id)
    WHERE month >= cohort_month
    GROUP BY cohort_month, month, cohort_size
)
SELECT
    *,
    sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since_signup) / cohort_size
        AS cumulative_revenue_per_customer
FROM activity
