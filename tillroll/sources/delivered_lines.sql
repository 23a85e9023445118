-- Every record line of the first delivery of each name. CSV files lose their first line.
SELECT entity, file_name AS source_file, arrived_at AS loaded_at, raw_line
FROM (
    SELECT *, unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT entity, file_name, arrived_at, regexp_split_to_array(body, '\r?\n') AS lines
        FROM ${routed_deliveries}
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, delivery_id) = 1
    )
)
WHERE raw_line != '' AND (line_no > 1 OR entity = 'sales')
