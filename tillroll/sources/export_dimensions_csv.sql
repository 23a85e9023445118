SELECT
    'customers' AS entity, customer_id AS record_id, nullif(name, '') AS name, nullif(country, '') AS country,
    nullif(email, '') AS email, NULL::VARCHAR AS category, NULL::DOUBLE AS price
FROM raw_customers
UNION ALL
SELECT 'products', product_id, nullif(name, ''), NULL, NULL, nullif(category, ''), price FROM raw_products
