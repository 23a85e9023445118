SELECT
    sale_id,
    count(*) AS row_count,
    count(DISTINCT source_file) AS files,
    count(DISTINCT (customer_id, product_id, quantity, sale_date)) AS versions,
    CASE
        WHEN versions = 1 THEN 'copy'
        WHEN count(DISTINCT (customer_id, product_id)) = 1 THEN 'correction'
        ELSE 'reused'
    END AS kind,
    min(loaded_at)::DATE AS first_load_date,
    max(loaded_at)::DATE AS last_load_date
FROM raw_sales
WHERE sale_id IS NOT NULL
GROUP BY sale_id
HAVING count(*) > 1
