SELECT
    source_file,
    count(*) AS row_count,
    count(*) - count(sale_id) AS null_sale_id,
    count(*) - count(customer_id) AS null_customer_id,
    count(*) - count(product_id) AS null_product_id,
    count(*) FILTER (quantity NOT BETWEEN 1 AND 100) AS bad_quantity,
    count(*) FILTER (sale_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity NOT BETWEEN 1 AND 100) AS bad_rows,
    bad_rows = 0 AS success
FROM raw_sales
GROUP BY source_file
