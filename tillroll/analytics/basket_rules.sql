WITH
    contents AS (SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, sale_date) AS basket, product_id FROM ${purchases}),
    overall AS (SELECT count(DISTINCT basket) AS n FROM contents),
    in_pairs AS (
        SELECT basket, a.product_id AS a, b.product_id AS b
        FROM contents AS a JOIN contents AS b USING (basket)
        WHERE a.product_id < b.product_id
        QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (SELECT greatest(5, n / 10000) FROM overall)
    ),
    sets AS (
        SELECT members, count(*) AS baskets
        FROM (
            SELECT [product_id] AS members FROM contents
            UNION ALL
            SELECT [a, b] FROM in_pairs
            UNION ALL
            SELECT [a, b, product_id] FROM in_pairs JOIN contents USING (basket) WHERE b < product_id
        )
        GROUP BY members
        HAVING count(*) >= (SELECT greatest(5, n / 10000) FROM overall)
    ),
    rules AS (
        SELECT [member FOR member IN members IF member != then_product] AS others, then_product, baskets
        FROM (SELECT *, unnest(members) AS then_product FROM sets WHERE len(members) > 1)
    )
SELECT
    others[1] AS if_product_a,
    others[2] AS if_product_b,
    then_product,
    rules.baskets,
    rules.baskets / given.baskets AS confidence,
    confidence / (single.baskets / (SELECT n FROM overall)) AS lift
FROM rules JOIN sets AS given ON given.members = others JOIN sets AS single ON single.members = [then_product]
