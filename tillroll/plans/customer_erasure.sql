WITH
    dormant AS (
        SELECT customer_id, max(loaded_at)::DATE AS last_seen
        FROM (FROM main.raw_customers UNION ALL BY NAME FROM main.raw_sales)
        WHERE customer_id IN (SELECT customer_id FROM main.raw_customers)
        GROUP BY customer_id
        HAVING last_seen < DATE '2024-10-01'
    ),
    raw_customers AS (
        SELECT * REPLACE (
            if(last_seen IS NOT NULL AND name IS NOT NULL, 'erased', name) AS name,
            if(last_seen IS NOT NULL AND email IS NOT NULL, 'erased', email) AS email
        )
        FROM main.raw_customers LEFT JOIN dormant USING (customer_id)
    ),
    clean AS (FROM ${customers_clean}),
    enriched AS (FROM ${sales_enriched}),
    activity AS (FROM ${client_activity})
SELECT
    *,
    (SELECT count(*) FROM raw_customers WHERE customer_id = dormant.customer_id) AS raw_rows,
    (SELECT count(*) FROM clean WHERE customer_id = dormant.customer_id) AS clean_rows,
    (SELECT count(*) FROM enriched WHERE customer_id = dormant.customer_id) AS enriched_rows,
    (SELECT count(*) FROM activity WHERE customer_id = dormant.customer_id) AS activity_rows,
    (
        SELECT coalesce(sum(activity.total_spent::DECIMAL(18, 2)), 0)::DOUBLE
        FROM activity WHERE customer_id = dormant.customer_id
    ) AS total_spent
FROM dormant
