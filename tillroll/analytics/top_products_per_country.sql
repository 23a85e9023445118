SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY amount DESC, product_id) AS place,
    product_id,
    product_name,
    amount::DOUBLE AS revenue,
    CASE WHEN sum(amount) OVER whole > 0 THEN amount::DOUBLE / (sum(amount) OVER whole)::DOUBLE END AS revenue_share
FROM (
    SELECT country, product_id, product_name, coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS amount
    FROM ${sales_current}
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY country)
QUALIFY place <= 10
