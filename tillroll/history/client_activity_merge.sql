WITH earlier AS (
    WITH
        raw_customers AS (FROM main.raw_customers WHERE loaded_at < '2025-09-01'),
        raw_products AS (FROM main.raw_products WHERE loaded_at < '2025-09-01'),
        raw_sales AS (FROM main.raw_sales WHERE loaded_at < '2025-09-01')
    FROM ${client_activity}
)
SELECT
    changed.customer_id, changed.name, changed.country,
    CASE WHEN earlier.customer_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    changed.number_of_purchases, changed.total_spent, changed.last_purchase_date,
    earlier.number_of_purchases AS old_purchases, earlier.total_spent AS old_spent
FROM (FROM ${client_activity} EXCEPT FROM earlier) AS changed
LEFT JOIN earlier
    ON changed.customer_id = earlier.customer_id
    AND changed.name IS NOT DISTINCT FROM earlier.name
    AND changed.country IS NOT DISTINCT FROM earlier.country
