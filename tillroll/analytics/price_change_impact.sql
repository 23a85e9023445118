SELECT
    product_id,
    change_date,
    old_price,
    new_price,
    count(DISTINCT sale_id) FILTER (sale_date BETWEEN change_date - 28 AND change_date - 1) AS sales_before,
    count(DISTINCT sale_id) FILTER (sale_date BETWEEN change_date AND change_date + 27) AS sales_after
FROM (
    SELECT
        product_id,
        load_date AS change_date,
        (lag(price) OVER (PARTITION BY product_id ORDER BY load_date))::DOUBLE AS old_price,
        price::DOUBLE AS new_price
    FROM ${daily_prices}
    QUALIFY old_price != new_price
)
LEFT JOIN raw_sales USING (product_id)
GROUP BY ALL
