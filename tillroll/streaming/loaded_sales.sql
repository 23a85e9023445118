SELECT sale_id, customer_id, product_id, quantity, sale_date, source_file, loaded_at
FROM ${delivered_sales_lines}
WHERE accepted
