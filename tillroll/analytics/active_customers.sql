WITH bought AS (
    SELECT sale_date, customer_id, count(*) AS copies
    FROM raw_sales
    WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    day AS sale_date,
    (sum(copies) FILTER (bought.sale_date = day))::BIGINT AS sale_rows,
    count(DISTINCT customer_id) FILTER (bought.sale_date = day) AS customers_1d,
    count(DISTINCT customer_id) FILTER (bought.sale_date > day - 7) AS customers_7d,
    count(DISTINCT customer_id) AS customers_30d
FROM (SELECT DISTINCT sale_date AS day FROM bought) JOIN bought ON bought.sale_date BETWEEN day - 29 AND day
GROUP BY day
