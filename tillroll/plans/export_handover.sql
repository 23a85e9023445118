-- The files keep every value but the empty string, which arrives as null.
WITH
    journeys(table_name, sent, received) AS (
        SELECT
            'raw_customers',
            [customer_id::VARCHAR, name, country, email],
            [customer_id::VARCHAR, nullif(name, ''), nullif(country, ''), nullif(email, '')]
        FROM raw_customers
        UNION ALL
        SELECT
            'raw_products',
            [product_id::VARCHAR, name, category, price::VARCHAR],
            [product_id::VARCHAR, nullif(name, ''), nullif(category, ''), price::VARCHAR]
        FROM raw_products
        UNION ALL
        SELECT
            'raw_sales',
            [sale_id::VARCHAR, customer_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, sale_date::VARCHAR] AS sale,
            sale
        FROM raw_sales
    ),
    tally AS (
        SELECT table_name, count(*) FILTER (is_sent) AS sent, count(*) FILTER (NOT is_sent) AS received
        FROM (
            SELECT table_name, sent AS record, true AS is_sent FROM journeys
            UNION ALL
            SELECT table_name, received, false FROM journeys
        )
        GROUP BY table_name, record
    )
SELECT
    table_name,
    coalesce(sum(sent), 0)::BIGINT AS sent_rows,
    coalesce(sum(received), 0)::BIGINT AS received_rows,
    count(*) FILTER (received > 0) AS received_distinct,
    sum(greatest(sent - received, 0))::BIGINT AS missing_rows,
    sum(greatest(received - sent, 0))::BIGINT AS extra_rows
FROM (VALUES ('raw_customers'), ('raw_products'), ('raw_sales')) AS names(table_name)
LEFT JOIN tally USING (table_name)
GROUP BY table_name
