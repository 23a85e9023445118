SELECT *
FROM raw_sales
WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY
        loaded_at DESC, source_file DESC, sale_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST
) = 1
