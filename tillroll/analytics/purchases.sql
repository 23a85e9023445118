SELECT DISTINCT customer_id, sale_date, sale_id, product_id
FROM raw_sales
WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
