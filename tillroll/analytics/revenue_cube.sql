SELECT
    grouping(country, category, sale_month) AS rolled_up,
    country,
    category,
    sale_month,
    coalesce(sum(total_amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    count(*) AS number_of_sales,
    count(DISTINCT customer_id) AS number_of_customers
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM ${sales_current})
GROUP BY CUBE (country, category, sale_month)
HAVING count(*) > 0
