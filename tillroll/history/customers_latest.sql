SELECT customer_id, name, country, email, loaded_at::DATE AS load_date
FROM ${tidy_customers}
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY loaded_at DESC, source_file DESC, email DESC, name DESC NULLS LAST, country DESC NULLS LAST
) = 1
