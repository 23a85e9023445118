SELECT * FROM (
    VALUES
        ('raw_customers', 'customer_id', 'number'), ('raw_customers', 'name', 'text'),
        ('raw_customers', 'country', 'text'), ('raw_customers', 'email', 'text'),
        ('raw_customers', 'source_file', 'text'), ('raw_customers', 'loaded_at', 'time'),
        ('raw_products', 'product_id', 'number'), ('raw_products', 'name', 'text'),
        ('raw_products', 'category', 'text'), ('raw_products', 'price', 'number'),
        ('raw_products', 'source_file', 'text'), ('raw_products', 'loaded_at', 'time'),
        ('raw_sales', 'sale_id', 'number'), ('raw_sales', 'customer_id', 'number'),
        ('raw_sales', 'product_id', 'number'), ('raw_sales', 'quantity', 'number'), ('raw_sales', 'sale_date', 'date'),
        ('raw_sales', 'source_file', 'text'), ('raw_sales', 'loaded_at', 'time')
) AS bronze(table_name, column_name, column_type)
