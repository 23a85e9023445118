SELECT
    DATE '2025-10-01' AS run_date,
    countries,
    revenue::DOUBLE AS total_revenue,
    '$' || format('{:,.2f}', revenue) AS revenue_text,
    (SELECT count(*) FROM ${top_products}) AS products
FROM (SELECT count(*) AS countries, coalesce(sum(total_sales::DECIMAL(18, 2)), 0) AS revenue FROM ${sales_by_country})
