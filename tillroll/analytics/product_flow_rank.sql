WITH RECURSIVE
    nodes AS (SELECT product_id, count(*) OVER () AS n FROM (SELECT DISTINCT product_id FROM ${purchases})),
    links AS (
        SELECT source, target, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
        FROM (
            SELECT
                lag(product_id) OVER (PARTITION BY customer_id ORDER BY sale_date, sale_id, product_id) AS source,
                product_id AS target
            FROM ${purchases}
        )
        WHERE source != target
        GROUP BY source, target
    ),
    scores(iteration, product_id, score) AS (
        SELECT 0, product_id, 1 / n FROM nodes
        UNION ALL (
            WITH flows AS (
                SELECT iteration, target, sum(score * coalesce(share, 1)) AS flow
                FROM scores LEFT JOIN links ON source = product_id
                WHERE iteration < 15
                GROUP BY ALL
            )
            SELECT iteration + 1, product_id, 0.15 / n + 0.85 * (coalesce(flow, 0) + spread / n)
            FROM (SELECT iteration, coalesce(sum(flow) FILTER (target IS NULL), 0) AS spread FROM flows GROUP BY ALL)
            JOIN nodes ON true
            LEFT JOIN (SELECT target AS product_id, flow FROM flows) USING (product_id)
        )
    )
SELECT product_id, score, coalesce(weight_in, 0)::BIGINT AS weight_in
FROM scores LEFT JOIN (SELECT target AS product_id, sum(weight) AS weight_in FROM links GROUP BY ALL) USING (product_id)
WHERE iteration = 15
