SELECT 'customers_bronze' AS suite, column_name, kind, element_count, unexpected_count, unexpected_count = 0 AS success
FROM (
    SELECT
        unnest(['customer_id', 'customer_id', 'name', 'email']) AS column_name,
        unnest(['unique', 'not_null', 'not_null', 'match_regex']) AS kind,
        count(*) AS element_count,
        unnest([
            count(*) FILTER (id_repeated), count(*) FILTER (id_null),
            count(*) FILTER (name_null), count(*) FILTER (email_malformed)
        ]) AS unexpected_count
    FROM ${flagged_customers}
)
