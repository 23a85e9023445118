WITH earlier AS (
    WITH raw_sales AS (FROM main.raw_sales WHERE loaded_at < '2025-09-30')
    FROM ${latest_sales}
)
SELECT
    sale_date,
    count(*) FILTER (NOT is_new) AS old_sales,
    count(*) FILTER (is_new) AS new_sales,
    coalesce(sum(quantity) FILTER (NOT is_new), 0)::BIGINT AS old_units,
    coalesce(sum(quantity) FILTER (is_new), 0)::BIGINT AS new_units
FROM (SELECT *, false AS is_new FROM earlier UNION ALL SELECT *, true FROM ${latest_sales})
GROUP BY sale_date
HAVING old_sales != new_sales OR old_units != new_units
