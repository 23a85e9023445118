WITH bought AS (
    SELECT customer_id, sale_date, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM raw_sales
    WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT *, active_customers / cohort_size AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, sale_date) AS months_since, count(DISTINCT customer_id) AS active_customers
    FROM bought
    GROUP BY ALL
)
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL) USING (cohort_month)
