SELECT 'bronze' AS layer, *, NULL::DOUBLE AS amount FROM ${bronze_row_counts}
UNION ALL
SELECT 'silver', 'customers_clean', count(*), NULL FROM ${customers_clean}
UNION ALL
SELECT 'silver', 'products_clean', count(*), NULL FROM ${products_clean}
UNION ALL
SELECT 'silver', 'sales_enriched', count(*), sum(total_amount::DECIMAL(18, 2)) FROM ${sales_enriched}
UNION ALL
SELECT 'gold', 'sales_by_country', count(*), sum(total_sales::DECIMAL(18, 2)) FROM ${sales_by_country}
UNION ALL
SELECT 'gold', 'top_products', count(*), sum(total_revenue::DECIMAL(18, 2)) FROM ${top_products}
UNION ALL
SELECT 'gold', 'client_activity', count(*), sum(total_spent::DECIMAL(18, 2)) FROM ${client_activity}
