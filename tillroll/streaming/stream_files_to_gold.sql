WITH
    raw_customers AS (FROM main.raw_customers UNION ALL FROM ${loaded_customers}),
    raw_products AS (FROM main.raw_products UNION ALL FROM ${loaded_products}),
    raw_sales AS (FROM main.raw_sales UNION ALL FROM ${loaded_sales})
FROM ${top_products}
