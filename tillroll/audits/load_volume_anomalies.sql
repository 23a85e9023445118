WITH loads AS (
    SELECT 'raw_customers' AS table_name, loaded_at::DATE AS load_date FROM raw_customers
    UNION ALL
    SELECT 'raw_products', loaded_at::DATE FROM raw_products
    UNION ALL
    SELECT 'raw_sales', loaded_at::DATE FROM raw_sales
),
days AS (
    SELECT table_name, load_date, coalesce(loaded, 0) AS row_count
    FROM (
        SELECT table_name, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
        FROM loads
        GROUP BY table_name
    )
    LEFT JOIN (SELECT *, count(*) AS loaded FROM loads GROUP BY ALL) USING (table_name, load_date)
)
SELECT
    *,
    CASE
        WHEN baseline IS NULL THEN 'warmup'
        WHEN row_count = 0 AND baseline != 0 THEN 'missing'
        WHEN row_count * 2 < baseline THEN 'low'
        WHEN row_count * 2 > baseline * 3 THEN 'high'
        ELSE 'ok'
    END AS status
FROM (
    SELECT today.*, CASE WHEN count(earlier.row_count) = 5 THEN median(earlier.row_count)::BIGINT END AS baseline
    FROM days AS today
    LEFT JOIN days AS earlier
        ON today.table_name = earlier.table_name AND today.load_date - earlier.load_date IN (7, 14, 21, 28, 35)
    GROUP BY ALL
)
