WITH
    raw_customers AS (FROM ${loaded_customers}),
    raw_products AS (FROM ${loaded_products}),
    raw_sales AS (FROM ${loaded_sales})
FROM ${table_inventory}
