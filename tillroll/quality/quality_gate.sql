WITH checks(place, check_name, issues) AS (
    SELECT 1, 'customers_null_check', count(*) FROM ${customers_clean} WHERE customer_id IS NULL OR email IS NULL
    UNION ALL
    SELECT 2, 'products_price_check', count(*) FROM ${products_clean} WHERE price <= 0
    UNION ALL
    SELECT 3, 'sales_orphan_check', count(*) FROM ${orphan_sales}
)
SELECT
    check_name,
    issues,
    issues = 0 AS passed,
    coalesce(
        'Data quality checks failed: '
        || (SELECT string_agg(check_name || ': ' || issues || ' issues found', ', ' ORDER BY place) FROM checks WHERE issues > 0),
        'All data quality checks passed'
    ) AS gate_message
FROM checks
