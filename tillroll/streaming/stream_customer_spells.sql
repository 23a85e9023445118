SELECT
    customer_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
    count(*) AS sale_rows, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_id ORDER BY sale_date) AS spell
    FROM (
        SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
        FROM raw_sales
        WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
    )
)
GROUP BY customer_id, spell
