SELECT 'sales_by_country_gold' AS suite, column_name, 'between' AS kind, element_count, unexpected_count, unexpected_count = 0 AS success
FROM (
    SELECT
        unnest(['total_sales', 'number_of_customers']) AS column_name,
        count(*) AS element_count,
        unnest([count(*) FILTER (total_sales < 0), count(*) FILTER (number_of_customers < 1)]) AS unexpected_count
    FROM ${sales_by_country}
)
