SELECT DISTINCT sale_id, customer_id, product_id, quantity, sale_date FROM raw_sales WHERE sale_id IS NOT NULL
