SELECT
    customer_id,
    buyer.name,
    buyer.country,
    count(*) AS number_of_purchases,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_spent,
    max(sale_date) AS last_purchase_date
FROM ${sales_enriched} JOIN ${customers_clean} AS buyer USING (customer_id)
GROUP BY ALL
