SELECT product_id, loaded_at::DATE AS load_date, price
FROM ${tidy_products}
QUALIFY row_number() OVER (PARTITION BY product_id, load_date ORDER BY loaded_at DESC, source_file DESC, price DESC) = 1
