SELECT
    listing.name,
    listing.category,
    sum(quantity)::BIGINT AS total_quantity_sold,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM ${sales_enriched} JOIN ${products_clean} AS listing USING (product_id)
GROUP BY ALL
ORDER BY total_revenue DESC
