SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL
SELECT 'raw_products', count(*) FROM raw_products
UNION ALL
SELECT 'raw_sales', count(*) FROM raw_sales
