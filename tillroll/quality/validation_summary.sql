SELECT
    *,
    count(*) OVER () AS total_validations,
    count(*) FILTER (success) OVER () AS successful,
    count(*) FILTER (NOT success) OVER () AS failed
FROM (
    SELECT suite, count(*) AS rules, count(*) FILTER (NOT success) AS failed_rules, bool_and(success) AS success
    FROM (
        FROM ${expect_customers_bronze}
        UNION ALL FROM ${expect_products_bronze}
        UNION ALL FROM ${expect_sales_enriched}
        UNION ALL FROM ${expect_sales_by_country}
    )
    GROUP BY suite
)
