SELECT 'products_bronze' AS suite, column_name, kind, element_count, unexpected_count, unexpected_count = 0 AS success
FROM (
    SELECT
        unnest(['price', 'category']) AS column_name,
        unnest(['between', 'in_set']) AS kind,
        count(*) AS element_count,
        unnest([count(*) FILTER (price_out_of_range), count(*) FILTER (category_off_list)]) AS unexpected_count
    FROM ${flagged_products}
)
