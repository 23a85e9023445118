-- Walks through each customer's sales of a returned product one at a time, keeping count of the units held.
WITH RECURSIVE sales AS MATERIALIZED (
    SELECT
        product_id, quantity, sale_date,
        quantity > 0 AND customer_id IS NOT NULL AND sale_date IS NOT NULL AS is_held,
        dense_rank() OVER (ORDER BY product_id, customer_id) AS holder,
        row_number() OVER (PARTITION BY product_id, customer_id ORDER BY sale_date NULLS FIRST, quantity DESC) AS step
    FROM ${latest_sales}
    WHERE product_id IS NOT NULL AND quantity != 0
),
walk (holder, step, held, bought_on, matched) AS (
    SELECT DISTINCT holder, 0::BIGINT, 0::BIGINT, NULL::DATE, 0::BIGINT FROM sales WHERE quantity < 0
    UNION ALL
    SELECT
        sales.holder,
        sales.step,
        CASE WHEN is_held OR quantity < 0 THEN greatest(held + quantity, 0) ELSE held END,
        CASE WHEN is_held THEN sale_date ELSE bought_on END,
        least(held, greatest(-quantity, 0))
    FROM walk JOIN sales ON sales.holder = walk.holder AND sales.step = walk.step + 1
)
SELECT
    product_id,
    sum(greatest(quantity, 0))::BIGINT AS units_sold,
    sum(greatest(-quantity, 0))::BIGINT AS units_returned,
    units_returned / nullif(units_sold, 0) AS return_rate,
    count(*) FILTER (quantity < 0) AS returns,
    count(*) FILTER (matched < -quantity) AS unmatched_returns,
    (units_returned - sum(matched))::BIGINT AS unmatched_units,
    sum(matched * (sale_date - bought_on)) / nullif(sum(matched), 0) AS mean_days_kept
FROM sales LEFT JOIN walk USING (holder, step)
GROUP BY product_id
HAVING units_returned > 0
