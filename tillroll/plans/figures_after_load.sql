WITH
    raw_customers AS (FROM main.raw_customers UNION ALL FROM ${loaded_customers}),
    raw_products AS (FROM main.raw_products UNION ALL FROM ${loaded_products}),
    raw_sales AS (FROM main.raw_sales UNION ALL FROM ${loaded_sales}),
    checked(table_name, check_name) AS (
        VALUES
            ('customers_clean', 'customers_null_check'),
            ('products_clean', 'products_price_check'),
            ('raw_sales', 'sales_orphan_check')
    ),
    validated(table_name, unexpected) AS (
        SELECT 'raw_customers', sum(unexpected_count) FROM ${expect_customers_bronze}
        UNION ALL SELECT 'raw_products', sum(unexpected_count) FROM ${expect_products_bronze}
        UNION ALL SELECT 'sales_enriched', sum(unexpected_count) FROM ${expect_sales_enriched}
        UNION ALL SELECT 'sales_by_country', sum(unexpected_count) FROM ${expect_sales_by_country}
    )
SELECT layer, table_name, row_count, amount, issues AS gate_issues, unexpected::BIGINT AS unexpected_count
FROM ${table_inventory}
LEFT JOIN checked USING (table_name)
LEFT JOIN ${quality_gate} USING (check_name)
LEFT JOIN validated USING (table_name)
