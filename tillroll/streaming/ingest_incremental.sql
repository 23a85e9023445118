SELECT file_name, entity, delivery_id, ignored_deliveries, coalesce(loaded, 0) AS rows_loaded, coalesce(rejected, 0) AS rows_rejected
FROM (
    SELECT file_name, entity, first(delivery_id ORDER BY arrived_at, delivery_id) AS delivery_id, count(*) - 1 AS ignored_deliveries
    FROM ${routed_deliveries}
    GROUP BY ALL
)
LEFT JOIN (
    SELECT source_file AS file_name, count(*) FILTER (accepted) AS loaded, count(*) FILTER (NOT accepted) AS rejected
    FROM ${judged_lines}
    GROUP BY ALL
) USING (file_name)
