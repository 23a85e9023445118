SELECT
    week_start,
    category,
    count(*) FILTER (NOT is_late) AS sale_rows,
    coalesce(sum(amount) FILTER (NOT is_late), 0)::DOUBLE AS revenue,
    count(*) FILTER (is_late) AS late_rows,
    coalesce(sum(amount) FILTER (is_late), 0)::DOUBLE AS late_revenue
FROM (
    SELECT
        date_trunc('week', sale_date)::DATE AS week_start,
        category,
        loaded_at >= week_start + INTERVAL 14 DAY AS is_late,
        quantity * price::DECIMAL(18, 2) AS amount
    FROM raw_sales JOIN ${products_latest} USING (product_id)
    WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL
)
GROUP BY ALL
