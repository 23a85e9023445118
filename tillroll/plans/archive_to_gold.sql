WITH
    csv AS (FROM ${ingest_sales_csv}),
    columnar AS (FROM ${ingest_sales_columnar}),
    whole AS (
        WITH raw_sales AS (FROM main.raw_sales UNION ALL BY NAME FROM csv UNION ALL BY NAME FROM columnar)
        FROM ${sales_by_country}
    ),
    from_earlier AS (FROM ${sales_by_country}),
    from_csv AS (WITH raw_sales AS (FROM csv) FROM ${sales_by_country}),
    from_columnar AS (WITH raw_sales AS (FROM columnar) FROM ${sales_by_country})
SELECT
    whole.*,
    coalesce(from_earlier.total_sales, 0) AS earlier_revenue,
    coalesce(from_csv.total_sales, 0) AS csv_revenue,
    coalesce(from_columnar.total_sales, 0) AS columnar_revenue
FROM whole
LEFT JOIN from_earlier ON whole.country IS NOT DISTINCT FROM from_earlier.country
LEFT JOIN from_csv ON whole.country IS NOT DISTINCT FROM from_csv.country
LEFT JOIN from_columnar ON whole.country IS NOT DISTINCT FROM from_columnar.country
