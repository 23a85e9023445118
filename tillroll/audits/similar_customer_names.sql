-- DuckDB's edit distance counts bytes, so characters are compared directly: two names are one edit apart
-- if they agree before their first difference and again after it.
WITH people AS (SELECT *, length(name) AS size FROM ${customers_latest} WHERE name != '' AND country != '')
SELECT customer_id_a, customer_id_b, country, (name_a != name_b)::BIGINT AS distance
FROM (
    SELECT
        a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.country, a.name AS name_a, b.name AS name_b,
        [place FOR place IN generate_series(1, greatest(a.size, b.size)) IF a.name[place] != b.name[place]][1] AS differs_at
    FROM people AS a JOIN people AS b ON a.country = b.country AND a.customer_id < b.customer_id
    WHERE abs(a.size - b.size) <= 1
        AND (left(a.name, 2) = left(b.name, 2) OR right(a.name, 2) = right(b.name, 2) OR least(a.size, b.size) < 5)
)
WHERE name_a = name_b
    OR name_a[differs_at + 1:] = name_b[differs_at + 1:]
    OR name_a[differs_at + 1:] = name_b[differs_at:]
    OR name_a[differs_at:] = name_b[differs_at + 1:]
