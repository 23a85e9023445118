SELECT
    buyer.country,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_sales,
    count(DISTINCT sale_id) AS number_of_sales,
    count(DISTINCT customer_id) AS number_of_customers
FROM ${sales_enriched} JOIN ${customers_clean} AS buyer USING (customer_id)
GROUP BY ALL
