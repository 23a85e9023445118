SELECT sale_id, customer_id, product_id, quantity, sale_date, source_file
FROM raw_sales ANTI JOIN raw_customers USING (customer_id)
