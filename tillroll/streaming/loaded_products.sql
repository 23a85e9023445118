SELECT
    try_cast(fields[1] AS BIGINT) AS product_id, fields[2] AS name, fields[3] AS category,
    try_cast(fields[4] AS DOUBLE) AS price, source_file, loaded_at
FROM ${delivered_csv_lines}
WHERE entity = 'products' AND accepted
