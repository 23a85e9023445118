-- Sales lines, each with its values and whether it is accepted.
SELECT
    entity, source_file, loaded_at, raw_line,
    numbers[1] AS sale_id, numbers[2] AS customer_id, numbers[3] AS product_id, numbers[4] AS quantity, sale_date,
    coalesce(
        json_type(document) = 'OBJECT'
        AND list_count(numbers) = len([member FOR member IN members IF member != 'null'])
        AND (date_text IS NULL OR sale_date BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'),
        false
    ) AS accepted
FROM (
    SELECT
        *,
        CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS document,
        json_extract(document, ['sale_id', 'customer_id', 'product_id', 'quantity'])::VARCHAR[] AS members,
        [CASE WHEN regexp_full_match(member, '-?[0-9]+') THEN try_cast(member AS BIGINT) END FOR member IN members] AS numbers,
        document ->> 'sale_date' AS date_text,
        CASE
            WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_text AS DATE)
            WHEN regexp_full_match(date_text, '[+-]?[0-9]+') THEN try(epoch_ms(date_text::BIGINT)::DATE)
        END AS sale_date
    FROM ${delivered_lines}
    WHERE entity = 'sales'
)
