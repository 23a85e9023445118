WITH
    landing_files AS (FROM main.landing_files WHERE contains(file_name, '2025-10-01')),
    raw_customers AS (FROM main.raw_customers UNION ALL FROM ${loaded_customers}),
    raw_products AS (FROM main.raw_products UNION ALL FROM ${loaded_products}),
    raw_sales AS (FROM main.raw_sales UNION ALL FROM ${loaded_sales}),
    gate AS (
        SELECT
            max(issues) FILTER (check_name = 'customers_null_check') AS customers_null_check,
            max(issues) FILTER (check_name = 'products_price_check') AS products_price_check,
            max(issues) FILTER (check_name = 'sales_orphan_check') AS sales_orphan_check,
            bool_and(passed) AS gate_passed
        FROM ${quality_gate}
    )
SELECT
    DATE '2025-10-01' AS run_date,
    (SELECT count(*) FROM raw_customers) AS raw_customers,
    (SELECT count(*) FROM raw_products) AS raw_products,
    (SELECT count(*) FROM raw_sales) AS raw_sales,
    (SELECT count(*) FROM ${customers_clean}) AS customers_clean,
    (SELECT count(*) FROM ${products_clean}) AS products_clean,
    (SELECT count(*) FROM ${sales_enriched}) AS sales_enriched,
    gate.*,
    countries,
    total_revenue,
    products
FROM gate LEFT JOIN ${run_metrics} ON gate_passed
