SELECT
    *,
    CASE
        WHEN contains(file_name, 'customers') THEN 'customers'
        WHEN contains(file_name, 'products') THEN 'products'
        WHEN contains(file_name, 'sales') THEN 'sales'
    END AS entity
FROM landing_files
WHERE entity IS NOT NULL
