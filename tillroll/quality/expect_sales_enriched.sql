SELECT 'sales_enriched_silver' AS suite, column_name, kind, element_count, unexpected_count, unexpected_count = 0 AS success
FROM (
    SELECT
        unnest(['sale_id', 'customer_id', 'product_id', 'total_amount', 'total_amount', 'quantity']) AS column_name,
        unnest(['not_null', 'not_null', 'not_null', 'not_null', 'between', 'between']) AS kind,
        count(*) AS element_count,
        unnest([
            count(*) - count(sale_id), count(*) - count(customer_id),
            count(*) - count(product_id), count(*) - count(total_amount),
            count(*) FILTER (total_amount < 0), count(*) FILTER (quantity NOT BETWEEN 1 AND 100)
        ]) AS unexpected_count
    FROM ${sales_enriched}
)
