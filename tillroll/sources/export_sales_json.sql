SELECT
    json_object(
        'sale_id', sale_id, 'customer_id', customer_id, 'product_id', product_id, 'quantity', quantity,
        'sale_date', (sale_date - DATE '1970-01-01') * 86400000
    )::VARCHAR AS json_line
FROM raw_sales
