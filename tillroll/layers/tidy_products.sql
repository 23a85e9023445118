SELECT
    product_id,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(name, ' '), ' ')], ' ') AS name,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(category, ' '), ' ')], ' ') AS category,
    round(price::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2) AS price,
    source_file,
    loaded_at
FROM raw_products
WHERE product_id IS NOT NULL AND raw_products.price > 0
