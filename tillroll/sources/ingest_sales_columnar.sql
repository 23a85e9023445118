WITH members AS (
    SELECT file_name, member, json_extract(body, member) AS cells
    FROM (FROM archive_files WHERE suffix(file_name, '.json') AND try(json_type(body)) = 'OBJECT'),
        unnest(['sale_id', 'customer_id', 'product_id', 'quantity', 'sale_date']) AS known(member)
),
cells AS (
    SELECT
        file_name, member, cell.key AS row_label, cell.value::VARCHAR AS spelling,
        CASE WHEN regexp_full_match(spelling, '-?[0-9]+') THEN try_cast(spelling AS BIGINT) END AS number
    FROM (SELECT * EXCLUDE (cells), unnest(map_entries(cells::MAP(VARCHAR, JSON))) AS cell FROM members WHERE json_type(cells) = 'OBJECT')
)
SELECT
    file_name AS source_file,
    row_label,
    max(number) FILTER (member = 'sale_id') AS sale_id,
    max(number) FILTER (member = 'customer_id') AS customer_id,
    max(number) FILTER (member = 'product_id') AS product_id,
    max(number) FILTER (member = 'quantity') AS quantity,
    epoch_ms(max(number) FILTER (member = 'sale_date'))::DATE AS sale_date
FROM cells
WHERE file_name NOT IN (SELECT file_name FROM members WHERE json_type(cells) NOT IN ('OBJECT', 'NULL'))
    AND file_name NOT IN (SELECT file_name FROM cells WHERE number IS NULL AND spelling != 'null')
GROUP BY ALL
