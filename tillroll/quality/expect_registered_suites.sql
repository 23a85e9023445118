WITH runnable AS (
    SELECT suite_rules.*
    FROM suite_rules JOIN ${bronze_columns} USING (table_name, column_name)
    WHERE kind IN ('not_null', 'unique')
        OR kind = 'between' AND column_type = 'number'
        OR kind = 'in_set' AND column_type = 'text' AND value_set IS NOT NULL
        OR kind = 'match_regex' AND column_type = 'text' AND try(regexp_matches('', regex)) IS NOT NULL
),
counted AS (
    SELECT
        rule_id,
        coalesce(sum(copies), 0)::BIGINT AS element_count,
        coalesce(sum(copies) FILTER (
            CASE
                WHEN value IS NULL THEN kind = 'not_null'
                WHEN kind = 'unique' THEN copies > 1
                WHEN kind = 'between' THEN try_cast(value AS DOUBLE) < min_value OR try_cast(value AS DOUBLE) > max_value
                WHEN kind = 'match_regex' THEN NOT regexp_matches(value, regex)
                WHEN kind = 'in_set' THEN NOT list_contains(value_set, value)
            END
        ), 0)::BIGINT AS unexpected_count
    FROM runnable LEFT JOIN ${bronze_values} USING (table_name, column_name)
    GROUP BY rule_id
)
SELECT
    rule_id, suite, element_count, unexpected_count,
    unexpected_count IS NOT DISTINCT FROM 0 AS success,
    bool_and(unexpected_count IS NOT DISTINCT FROM 0) OVER (PARTITION BY suite) AS suite_success
FROM suite_rules LEFT JOIN counted USING (rule_id)
