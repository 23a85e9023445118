SELECT
    *,
    price NOT BETWEEN 0 AND 10000 AS price_out_of_range,
    category NOT IN ('Electronics', 'Clothing', 'Sports', 'Home', 'Books') AS category_off_list
FROM raw_products
