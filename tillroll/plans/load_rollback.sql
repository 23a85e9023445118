WITH
    published AS (FROM ${top_products}),
    rebuilt AS (
        WITH
            raw_customers AS (FROM main.raw_customers WHERE NOT contains(source_file, '2025-02-14')),
            raw_products AS (FROM main.raw_products WHERE NOT contains(source_file, '2025-02-14')),
            raw_sales AS (FROM main.raw_sales WHERE NOT contains(source_file, '2025-02-14'))
        SELECT *, true AS present FROM ${top_products}
    )
SELECT
    published.name,
    published.category,
    if(present, 'update', 'delete') AS change_type,
    published.total_quantity_sold AS old_quantity,
    published.total_revenue AS old_revenue,
    rebuilt.total_quantity_sold AS new_quantity,
    rebuilt.total_revenue AS new_revenue
FROM published
LEFT JOIN rebuilt
    ON published.name IS NOT DISTINCT FROM rebuilt.name AND published.category IS NOT DISTINCT FROM rebuilt.category
WHERE present IS NULL OR old_quantity IS DISTINCT FROM new_quantity OR old_revenue IS DISTINCT FROM new_revenue
