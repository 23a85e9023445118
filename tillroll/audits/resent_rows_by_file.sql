SELECT
    table_name,
    source_file,
    count(*) AS row_count,
    count(*) FILTER (source_file != first_file) AS resent_rows,
    resent_rows / row_count AS resent_share
FROM (
    SELECT *, first(source_file) OVER (PARTITION BY table_name, record ORDER BY loaded_at, source_file) AS first_file
    FROM (
        SELECT
            'raw_customers' AS table_name, source_file, loaded_at, json_array(customer_id, name, country, email) AS record
        FROM raw_customers
        UNION ALL
        SELECT 'raw_products', source_file, loaded_at, json_array(product_id, name, category, price)
        FROM raw_products
        UNION ALL
        SELECT 'raw_sales', source_file, loaded_at, json_array(sale_id, customer_id, product_id, quantity, sale_date)
        FROM raw_sales
    )
)
GROUP BY table_name, source_file
