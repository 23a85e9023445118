SELECT sale_id, sale.product_id, sale_date, quantity, price::DOUBLE AS unit_price, (quantity * price)::DOUBLE AS total_amount
FROM raw_sales AS sale
ASOF LEFT JOIN ${daily_prices} AS listed ON sale.product_id = listed.product_id AND sale_date >= load_date
WHERE sale_id IS NOT NULL
