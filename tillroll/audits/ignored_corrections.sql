SELECT entity, file_name, delivery_id, raw_line
FROM (
    SELECT entity, file_name, delivery_id, arrived_at, unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM ${routed_deliveries})
)
ANTI JOIN ${delivered_lines} USING (entity, raw_line)
WHERE raw_line != '' AND (line_no > 1 OR entity = 'sales')
QUALIFY row_number() OVER (PARTITION BY entity, raw_line ORDER BY arrived_at, delivery_id) = 1
