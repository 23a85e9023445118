SELECT
    *,
    customer_id IS NOT NULL AND count(*) OVER (PARTITION BY customer_id) > 1 AS id_repeated,
    customer_id IS NOT NULL AND count(*) OVER (PARTITION BY customer_id, loaded_at::DATE) > 1 AS id_repeated_that_day,
    customer_id IS NULL AS id_null,
    name IS NULL AS name_null,
    coalesce(NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false) AS email_malformed
FROM raw_customers
