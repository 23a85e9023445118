SELECT product_id, name, category, price::DOUBLE AS price, loaded_at::DATE AS load_date
FROM ${tidy_products}
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY loaded_at DESC, source_file DESC, price DESC, name DESC NULLS LAST, category DESC NULLS LAST
) = 1
