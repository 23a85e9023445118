SELECT try_cast(fields[1] AS BIGINT) AS customer_id, fields[2] AS name, fields[3] AS country, fields[4] AS email, source_file, loaded_at
FROM ${delivered_csv_lines}
WHERE entity = 'customers' AND accepted
