WITH cells AS (
    SELECT 'raw_customers' AS table_name, 'country' AS column_name, loaded_at, country AS value FROM raw_customers
    UNION ALL
    SELECT 'raw_products', 'category', loaded_at, category FROM raw_products
    UNION ALL
    SELECT 'raw_products', 'price', loaded_at, CASE
        WHEN price < 0.01 THEN 'under 0.01'
        WHEN price < 10000 THEN 'under ' || [bound FOR bound IN [10, 30, 100, 300, 1000, 3000, 10000] IF price < bound][1]
        WHEN price IS NOT NULL THEN 'more'
    END
    FROM raw_products
    UNION ALL
    SELECT 'raw_sales', 'quantity', loaded_at, quantity::VARCHAR FROM raw_sales
),
compared AS (
    SELECT
        table_name, column_name, load_month, value,
        count(*) FILTER (age = 0) AS now,
        count(*) FILTER (age = 1) AS earlier,
        sum(now) OVER own_month AS all_now,
        sum(earlier) OVER own_month AS all_earlier
    FROM (
        SELECT *, (date_trunc('month', loaded_at) + to_months(age))::DATE AS load_month
        FROM (SELECT *, unnest([0, 1]) AS age FROM cells)
    )
    GROUP BY table_name, column_name, load_month, value
    WINDOW own_month AS (PARTITION BY table_name, column_name, load_month)
)
SELECT
    table_name, column_name, load_month,
    all_now::BIGINT AS row_count,
    sum(abs(now / all_now - earlier / all_earlier)) OVER own_month / 2 AS shift,
    value AS moved_value,
    earlier / all_earlier AS share_before,
    now / all_now AS share_now
FROM compared
WHERE all_now > 0 AND all_earlier > 0
WINDOW own_month AS (PARTITION BY table_name, column_name, load_month)
QUALIFY row_number() OVER (own_month ORDER BY abs(now * all_earlier - earlier * all_now) DESC, value DESC NULLS LAST) = 1
