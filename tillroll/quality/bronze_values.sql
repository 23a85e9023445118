SELECT table_name, column_name, value, count(*) AS copies
FROM (
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_sales', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sales) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL
