SELECT
    product_id,
    sent.product_category AS raw_product_category,
    sent.active_flag AS raw_active_flag,
    sent.standard_unit_cost AS raw_standard_unit_cost,
    sent.list_price AS raw_list_price,
    product_category, active_flag, standard_unit_cost, list_price
FROM typed_products
