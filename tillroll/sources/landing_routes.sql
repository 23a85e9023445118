SELECT file_name, entity, 'raw/' || entity || '/' || file_name AS object_key, count(*) AS deliveries
FROM ${routed_deliveries}
WHERE contains(file_name, '2025-10-01')
GROUP BY ALL
