SELECT
    product_id,
    amount::DOUBLE AS revenue,
    place,
    running::DOUBLE AS running_revenue,
    CASE
        WHEN sales = 0 THEN 'unsold'
        WHEN amount <= 0 THEN 'C'
        WHEN running - amount < overall * 0.8 THEN 'A'
        WHEN running - amount < overall * 0.95 THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM (
    SELECT
        *,
        row_number() OVER ranked AS place,
        sum(greatest(amount, 0)) OVER ranked AS running,
        sum(greatest(amount, 0)) OVER () AS overall
    FROM (
        SELECT product_id, count(sale_id) AS sales, coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS amount
        FROM ${products_latest} LEFT JOIN ${sales_current} USING (product_id)
        GROUP BY ALL
    )
    WINDOW ranked AS (ORDER BY amount DESC, product_id)
)
