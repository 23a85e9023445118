-- Rebuilds silver and gold once for every month end.
WITH
    runs AS (SELECT DISTINCT last_day(loaded_at::DATE) AS run_date FROM raw_sales),
    sales AS (SELECT run_date, raw_sales.* FROM runs JOIN raw_sales ON loaded_at::DATE <= run_date),
    accounts AS (SELECT DISTINCT run_date, customer_id FROM runs JOIN raw_customers ON loaded_at::DATE <= run_date),
    buyers AS (
        SELECT DISTINCT run_date, customer_id, name, country, email
        FROM runs JOIN ${tidy_customers} ON loaded_at::DATE <= run_date
    ),
    listings AS (
        SELECT DISTINCT run_date, product_id, name, category, price
        FROM runs JOIN ${tidy_products} ON loaded_at::DATE <= run_date
    ),
    priced AS MATERIALIZED (
        SELECT run_date, customer_id, product_id, quantity * price AS amount
        FROM sales JOIN listings USING (run_date, product_id)
        WHERE sale_id IS NOT NULL
    ),
    enriched AS MATERIALIZED (SELECT priced.* FROM priced JOIN buyers USING (run_date, customer_id))
SELECT
    run_date,
    coalesce(countries, 0) AS countries,
    coalesce(revenue, 0)::DOUBLE AS total_revenue,
    coalesce(products, 0) AS products,
    coalesce(orphans, 0) AS orphan_sales
FROM runs
LEFT JOIN (
    SELECT run_date, count(DISTINCT [country]) AS countries, sum(amount) AS revenue
    FROM enriched JOIN buyers USING (run_date, customer_id)
    GROUP BY ALL
) USING (run_date)
LEFT JOIN (
    SELECT run_date, count(DISTINCT [name, category]) AS products
    FROM enriched JOIN listings USING (run_date, product_id)
    GROUP BY ALL
) USING (run_date)
LEFT JOIN (
    SELECT run_date, count(*) AS orphans FROM sales ANTI JOIN accounts USING (run_date, customer_id) GROUP BY ALL
) USING (run_date)
