SELECT
    sent.delivery_id,
    file_name,
    entity,
    strlen(sent.body) AS bytes,
    CASE
        WHEN entity IS NULL THEN 'unrouted'
        WHEN sent.delivery_id = taken.delivery_id THEN 'loaded'
        WHEN sent.body = taken.body THEN 'repeated'
        ELSE 'changed'
    END AS outcome,
    taken.delivery_id AS loaded_delivery_id
FROM landing_files AS sent
LEFT JOIN (
    SELECT *
    FROM ${routed_deliveries}
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, delivery_id) = 1
) AS taken USING (file_name)
