-- Customer and product lines, each with its four fields and whether it is accepted.
SELECT
    *,
    coalesce(
        regexp_full_match(raw_line || ',', '((("[^"]*")+|[^",]*),){4}')
        AND (fields[1] IS NULL OR regexp_full_match(fields[1], '[+-]?[0-9]+') AND try_cast(fields[1] AS BIGINT) IS NOT NULL)
        AND (
            entity = 'customers' OR fields[4] IS NULL
            OR regexp_full_match(fields[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(fields[4] AS DOUBLE))
        ),
        false
    ) AS accepted
FROM (
    SELECT
        *,
        [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(raw_line || ',', '(("[^"]*")+|[^",]*),', 1)
        ] AS fields
    FROM ${delivered_lines}
    WHERE entity != 'sales'
)
