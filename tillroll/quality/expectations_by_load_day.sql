SELECT *, unexpected_count = 0 AS success
FROM (
    SELECT
        loaded_at::DATE AS load_date,
        'customers_bronze' AS suite,
        unnest(['customer_id', 'customer_id', 'name', 'email']) AS column_name,
        unnest(['unique', 'not_null', 'not_null', 'match_regex']) AS kind,
        count(*) AS element_count,
        unnest([
            count(*) FILTER (id_repeated_that_day), count(*) FILTER (id_null),
            count(*) FILTER (name_null), count(*) FILTER (email_malformed)
        ]) AS unexpected_count
    FROM ${flagged_customers}
    GROUP BY 1
    UNION ALL
    SELECT
        loaded_at::DATE,
        'products_bronze',
        unnest(['price', 'category']),
        unnest(['between', 'in_set']),
        count(*),
        unnest([count(*) FILTER (price_out_of_range), count(*) FILTER (category_off_list)])
    FROM ${flagged_products}
    GROUP BY 1
)
