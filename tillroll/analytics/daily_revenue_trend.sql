WITH days AS (
    SELECT country, sale_date, coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS amount
    FROM ${sales_current}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.country,
    today.sale_date,
    today.amount::DOUBLE AS revenue,
    (sum(earlier.amount) FILTER (earlier.sale_date > today.sale_date - 7))::DOUBLE AS revenue_7d,
    (sum(earlier.amount) FILTER (year(earlier.sale_date) = year(today.sale_date)))::DOUBLE AS revenue_ytd,
    (sum(earlier.amount) FILTER (earlier.sale_date = today.sale_date - 364))::DOUBLE AS revenue_year_ago
FROM days AS today
JOIN days AS earlier ON earlier.country IS NOT DISTINCT FROM today.country AND earlier.sale_date <= today.sale_date
GROUP BY today.country, today.sale_date, today.amount
