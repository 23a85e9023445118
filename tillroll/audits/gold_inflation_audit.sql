SELECT
    country,
    published::DOUBLE AS gold_revenue,
    gold_sales,
    earned::DOUBLE AS current_revenue,
    current_sales,
    (published - earned)::DOUBLE AS excess_revenue,
    published::DOUBLE / nullif(earned::DOUBLE, 0) AS inflation
FROM (
    SELECT
        country,
        coalesce(sum(total_sales::DECIMAL(18, 2)), 0) AS published,
        coalesce(max(number_of_sales), 0) AS gold_sales,
        coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS earned,
        count(sale_id) AS current_sales
    FROM (FROM ${sales_by_country} UNION ALL BY NAME FROM ${sales_current})
    GROUP BY country
)
