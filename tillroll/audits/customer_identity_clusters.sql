WITH RECURSIVE
    uses AS (
        SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
        FROM raw_customers
        WHERE customer_id IS NOT NULL
            AND regexp_full_match(trim(email, ' '), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
    ),
    reached(customer_id, other_id) AS (
        SELECT DISTINCT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
        UNION
        SELECT reached.customer_id, onward.customer_id
        FROM reached
        JOIN uses ON uses.customer_id = reached.other_id
        JOIN uses AS onward ON onward.address = uses.address
    )
SELECT customer_id, min(other_id) AS person_id, count(*) AS accounts FROM reached GROUP BY customer_id
