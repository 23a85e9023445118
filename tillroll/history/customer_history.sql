WITH days AS (
    SELECT customer_id, name, country, email, loaded_at::DATE AS day
    FROM ${tidy_customers}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, day
        ORDER BY loaded_at DESC, source_file DESC, email DESC, name DESC NULLS LAST, country DESC NULLS LAST
    ) = 1
),
changes AS (
    FROM days
    QUALIFY [name, country, email] IS DISTINCT FROM lag([name, country, email]) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT customer_id, row_number() OVER by_day AS version_no, name, country, email, day AS valid_from, lead(day) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY customer_id ORDER BY day)
