SELECT
    table_name,
    column_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
    min(try_cast(value AS DOUBLE)) FILTER (column_type = 'number') AS min_number,
    max(try_cast(value AS DOUBLE)) FILTER (column_type = 'number') AS max_number,
    min(length(value)) FILTER (column_type = 'text') AS min_length,
    max(length(value)) FILTER (column_type = 'text') AS max_length,
    min(try_cast(value AS DATE)) FILTER (column_type = 'date') AS min_date,
    max(try_cast(value AS DATE)) FILTER (column_type = 'date') AS max_date
FROM ${bronze_columns} LEFT JOIN ${bronze_values} USING (table_name, column_name)
WHERE column_name NOT IN ('source_file', 'loaded_at')
GROUP BY ALL
