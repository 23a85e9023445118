SELECT
    customer_id,
    recency_days,
    frequency,
    spent::DOUBLE AS monetary,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS m_score
FROM (
    SELECT
        customer_id,
        DATE '2025-10-01' - max(sale_date) AS recency_days,
        count(DISTINCT sale_date) AS frequency,
        coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS spent
    FROM ${sales_current}
    WHERE sale_date < DATE '2025-10-01'
    GROUP BY customer_id
)
