SELECT load_month, outcome, count(*) AS raw_rows, sum(CASE WHEN outcome = 'kept' THEN pairs ELSE 0 END)::BIGINT AS silver_rows
FROM (
    SELECT
        date_trunc('month', loaded_at)::DATE AS load_month,
        CASE
            WHEN sale_id IS NULL THEN 'null_sale_id'
            WHEN customer_id IS NULL THEN 'null_customer'
            WHEN customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
            WHEN buyers IS NULL THEN 'filtered_customer'
            WHEN product_id IS NULL THEN 'null_product'
            WHEN product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL) THEN 'unknown_product'
            WHEN listings IS NULL THEN 'filtered_product'
            ELSE 'kept'
        END AS outcome,
        buyers * listings AS pairs
    FROM raw_sales
    LEFT JOIN (SELECT customer_id, count(*) AS buyers FROM ${customers_clean} GROUP BY ALL) USING (customer_id)
    LEFT JOIN (SELECT product_id, count(*) AS listings FROM ${products_clean} GROUP BY ALL) USING (product_id)
)
GROUP BY ALL
