SELECT
    homes.country,
    date_trunc('month', sale_date)::DATE AS sale_month,
    count(*) AS number_of_sales,
    count(homes.valid_from) FILTER (homes.country IS DISTINCT FROM buyer.country) AS moved_sales,
    count(*) FILTER (homes.valid_from IS NULL) AS unplaced_sales,
    count(*) FILTER (prices.price IS NULL) AS unpriced_sales,
    coalesce(sum(quantity * prices.price), 0)::DOUBLE AS revenue,
    coalesce(sum(quantity * listing.price::DECIMAL(18, 2)) FILTER (prices.price IS NOT NULL), 0)::DOUBLE
        AS revenue_at_current_prices
FROM ${latest_sales} AS sale
ASOF LEFT JOIN ${customer_history} AS homes ON sale.customer_id = homes.customer_id AND sale_date >= homes.valid_from
ASOF LEFT JOIN ${daily_prices} AS prices ON sale.product_id = prices.product_id AND sale_date >= prices.load_date
JOIN ${customers_latest} AS buyer ON sale.customer_id = buyer.customer_id
JOIN ${products_latest} AS listing ON sale.product_id = listing.product_id
WHERE sale_date IS NOT NULL
GROUP BY ALL
