SELECT
    customer_id,
    sent.customer_segment AS raw_customer_segment,
    sent.region AS raw_region,
    sent.signup_date AS raw_signup_date,
    sent.country AS raw_country,
    customer_segment, region, signup_date, country
FROM typed_customers
