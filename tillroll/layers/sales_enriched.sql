SELECT
    sale_id, sale_date, customer_id, buyer.name AS customer_name, country,
    product_id, listing.name AS product_name, category, quantity,
    (quantity * price::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM raw_sales
JOIN ${customers_clean} AS buyer USING (customer_id)
JOIN ${products_clean} AS listing USING (product_id)
WHERE sale_id IS NOT NULL
