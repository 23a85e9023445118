SELECT numbers[1] AS sale_id, numbers[2] AS customer_id, numbers[3] AS product_id, numbers[4] AS quantity, sale_date, source_file
FROM (
    SELECT
        file_name AS source_file,
        line,
        [nullif(trim(field, '"'), '') FOR field IN string_split(line, ',')] AS fields,
        [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT) END FOR field IN fields] AS numbers,
        CASE
            WHEN regexp_full_match(fields[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(fields[5] AS DATE)
            ELSE try(epoch_ms(numbers[5])::DATE)
        END AS sale_date
    FROM archive_files, unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS lines(line)
    WHERE suffix(file_name, '.csv')
)
WHERE regexp_full_match(line || ',', '(("[^",]*"|[^",]*),){5}')
    AND list_count(numbers[1:4]) = list_count(fields[1:4])
    AND (fields[5] IS NULL OR sale_date BETWEEN DATE '0001-01-01' AND DATE '9999-12-31')
