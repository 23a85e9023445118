-- Orphans need no filter here: a sale without a raw customer has no clean one either.
WITH
    landing_files AS (FROM main.landing_files WHERE contains(file_name, '2025-10-01')),
    raw_customers AS (FROM main.raw_customers UNION ALL FROM ${loaded_customers}),
    raw_products AS (FROM (FROM main.raw_products UNION ALL FROM ${loaded_products}) WHERE price >= 0.005),
    raw_sales AS (FROM main.raw_sales UNION ALL FROM ${loaded_sales})
FROM ${sales_by_country}
