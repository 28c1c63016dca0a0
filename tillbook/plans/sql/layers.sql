-- The silver and gold tables, as common table expressions over the five raw feeds.
WITH readable_dates AS (
    SELECT text, notation, try_strptime(text, ['%d.%m.%Y', '%Y-%m-%d', '%Y/%m/%d'])::DATE AS day
    FROM (
        SELECT order_date AS text FROM sales_raw
        UNION SELECT return_date FROM returns_raw
        UNION SELECT signup_date FROM customers_raw
    )
    JOIN (
        VALUES
            ('dd.MM.yyyy', '99.99.9999'),
            ('yyyy-MM-dd', '9999-99-99'),
            ('yyyy/MM/dd', '9999/99/99')
    ) AS notations (notation, shape) ON regexp_replace(text, '\d', '9', 'g') = shape
    WHERE day >= DATE '0001-01-01'
),
typed_sales AS (
    SELECT
        order_line_id, order_id, customer_id, product_id,
        day AS order_date,
        CASE lower(trim(channel, ' '))
            WHEN 'market place' THEN 'marketplace'
            WHEN 'store' THEN 'retail store'
            ELSE lower(trim(channel, ' '))
        END AS channel,
        TRY_CAST(regexp_extract(units, $integer, 1) AS INTEGER) AS units,
        TRY_CAST(regexp_extract(unit_price, $decimal, 1) AS DECIMAL(10, 2)) AS unit_price,
        (
            TRY_CAST(
                regexp_extract(replace(replace(discount_pct, ',', '.'), '%', ''), $decimal, 1)
                AS DECIMAL(10, 4)
            ) * if(contains(discount_pct, '%'), 0.01, 1.00)
        )::DECIMAL(14, 8) AS discount_pct,
        upper(trim(currency, ' ')) AS currency,
        delivered_at, sent
    FROM sales_raw AS sent
    LEFT JOIN readable_dates ON text = sent.order_date
),
judged_sales AS (
    SELECT
        *,
        (order_date IS NOT NULL AND units > 0 AND unit_price > 0 AND discount_pct BETWEEN 0 AND 1)
            IS TRUE AS valid
    FROM typed_sales
),
silver_sales AS (
    SELECT DISTINCT * EXCLUDE (delivered_at, sent, valid) FROM judged_sales WHERE valid
),
typed_customers AS (
    SELECT
        customer_id,
        CASE lower(trim(customer_segment, ' '))
            WHEN 'new' THEN 'New'
            WHEN 'returning' THEN 'Returning'
            WHEN 'vip' THEN 'VIP'
            ELSE customer_segment
        END AS customer_segment,
        CASE
            WHEN lower(trim(region, ' ')) IN ('hh', 'hamburg') THEN 'Hamburg'
            WHEN lower(trim(region, ' ')) = 'berlin' THEN 'Berlin'
            WHEN lower(trim(region, ' ')) IN ('nord', 'north') THEN 'Nord'
            WHEN lower(trim(region, ' ')) IN ('sued', 'süd') THEN 'Süd'
            WHEN lower(trim(region, ' ')) = 'west' THEN 'West'
            ELSE region
        END AS region,
        day AS signup_date,
        upper(trim(country, ' ')) AS country,
        email, loyalty_card, delivered_at, sent
    FROM customers_raw AS sent
    LEFT JOIN readable_dates ON text = sent.signup_date
),
silver_customers AS (
    SELECT *
    FROM (SELECT DISTINCT * EXCLUDE (delivered_at, sent) FROM typed_customers)
    QUALIFY customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) = 1
),
typed_products AS (
    SELECT
        product_id, product_name,
        CASE lower(trim(product_category, ' '))
            WHEN 'electronics' THEN 'Electronics'
            WHEN 'home' THEN 'Home'
            WHEN 'home & living' THEN 'Home'
            WHEN 'lifestyle' THEN 'Lifestyle'
            WHEN 'office' THEN 'Office'
            ELSE product_category
        END AS product_category,
        CASE
            WHEN lower(trim(active_flag, ' ')) IN ('1', 'y', 'yes') THEN true
            WHEN lower(trim(active_flag, ' ')) IN ('0', 'n', 'no') THEN false
        END AS active_flag,
        TRY_CAST(regexp_extract(standard_unit_cost, $decimal, 1) AS DECIMAL(10, 2))
            AS standard_unit_cost,
        TRY_CAST(regexp_extract(list_price, $decimal, 1) AS DECIMAL(10, 2)) AS list_price,
        delivered_at, sent
    FROM products_raw AS sent
),
silver_products AS (
    SELECT *
    FROM (SELECT DISTINCT * EXCLUDE (delivered_at, sent) FROM typed_products)
    QUALIFY product_id IS NULL OR count(*) OVER (PARTITION BY product_id) = 1
),
typed_returns AS (
    SELECT
        order_line_id,
        day AS return_date,
        TRY_CAST(regexp_extract(return_qty, $integer, 1) AS INTEGER) AS return_qty,
        TRY_CAST(regexp_extract(refund_amount, $decimal, 1) AS DECIMAL(10, 2))
            AS refund_amount,
        return_reason, delivered_at, sent
    FROM returns_raw AS sent
    LEFT JOIN readable_dates ON text = sent.return_date
),
silver_returns AS (
    SELECT DISTINCT order_line_id, return_date, return_qty, refund_amount, return_reason
    FROM typed_returns
    JOIN (SELECT DISTINCT order_line_id, units FROM silver_sales) USING (order_line_id)
    WHERE return_qty BETWEEN 1 AND units AND return_date IS NOT NULL AND refund_amount IS NOT NULL
),
typed_targets AS (
    SELECT
        channel,
        TRY_CAST(regexp_extract(revenue_target, $decimal, 1) AS DECIMAL(12, 2))
            AS revenue_target,
        TRY_CAST(regexp_extract(gross_margin_target_pct, $decimal, 1) AS DECIMAL(10, 4))
            AS gross_margin_target_pct,
        CASE
            WHEN contains(target_month, '0000') THEN NULL
            WHEN regexp_full_match(target_month, '\d\d/\d{4}|\d{4}-\d\d')
                THEN try_strptime(target_month, ['%m/%Y', '%Y-%m'])::DATE
        END AS month,
        delivered_at, sent
    FROM monthly_targets_raw AS sent
),
silver_monthly_targets AS (
    SELECT * EXCLUDE (delivered_at, sent) FROM typed_targets
),
revenue_plan AS (
    SELECT month, lower(trim(channel, ' ')) AS channel, revenue_target
    FROM typed_targets
    WHERE month IS NOT NULL AND typed_targets.channel IS NOT NULL AND revenue_target > 0
    QUALIFY row_number() OVER (
        PARTITION BY month, lower(trim(typed_targets.channel, ' '))
        ORDER BY delivered_at DESC, revenue_target DESC
    ) = 1
),
fact_sales AS (
    SELECT
        *,
        (units::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS gross_revenue,
        (gross_revenue * discount_pct)::DECIMAL(36, 10) AS discount_amount,
        (gross_revenue - discount_amount)::DECIMAL(37, 10) AS sales_net_revenue,
        (sales_net_revenue - refund_amount)::DECIMAL(38, 10) AS net_revenue,
        units - returned_qty AS net_units,
        (net_units * standard_unit_cost)::DECIMAL(31, 2) AS cogs,
        (net_revenue - cogs)::DECIMAL(38, 8) AS gross_profit,
        date_trunc('month', order_date)::DATE AS month
    FROM (
        SELECT
            silver_sales.*, product_category, standard_unit_cost,
            coalesce(quantity, 0)::BIGINT AS returned_qty,
            coalesce(refund, 0)::DECIMAL(20, 2) AS refund_amount
        FROM silver_sales
        LEFT JOIN silver_products USING (product_id)
        LEFT JOIN (
            SELECT order_line_id, sum(return_qty) AS quantity, sum(refund_amount) AS refund
            FROM silver_returns
            GROUP BY ALL
        ) USING (order_line_id)
    )
),
product_versions AS (
    SELECT
        * EXCLUDE (delivered_at),
        (row_number() OVER in_time)::INTEGER AS version_no,
        delivered_at AS valid_from,
        lead(delivered_at) OVER in_time AS valid_to,
        valid_to IS NULL AS is_current
    FROM (
        SELECT *
        FROM (
            SELECT *
            FROM (SELECT DISTINCT * EXCLUDE (sent) FROM typed_products WHERE product_id IS NOT NULL)
            QUALIFY count(*) OVER (PARTITION BY product_id, delivered_at) = 1
        )
        QUALIFY (product_name, product_category, active_flag, standard_unit_cost, list_price)
            IS DISTINCT FROM
            lag((product_name, product_category, active_flag, standard_unit_cost, list_price))
                OVER (PARTITION BY product_id ORDER BY delivered_at)
    )
    WINDOW in_time AS (PARTITION BY product_id ORDER BY delivered_at)
)
