SELECT *, true AS enriched FROM ${sales_enriched}
UNION ALL BY NAME
SELECT sale_id, sale_date, customer_id, product_id, quantity, false AS enriched
FROM raw_sales
WHERE (
    sale_id IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM ${customers_clean})
    AND product_id IN (SELECT product_id FROM ${products_clean})
) IS NOT TRUE
