SELECT
    sale_id, customer_id, source_file,
    CASE WHEN known_at <= loaded_at + INTERVAL 72 HOUR THEN 'resolved' ELSE 'orphan' END AS status,
    CASE WHEN status = 'resolved' THEN (epoch_us(known_at) - epoch_us(loaded_at)) // 1000000 END AS wait_seconds
FROM raw_sales
LEFT JOIN (SELECT customer_id, min(loaded_at) AS known_at FROM raw_customers GROUP BY ALL) USING (customer_id)
WHERE customer_id IS NOT NULL AND (known_at IS NULL OR known_at > loaded_at)
