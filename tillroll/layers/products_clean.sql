SELECT DISTINCT product_id, name, category, price::DOUBLE AS price FROM ${tidy_products}
