SELECT DISTINCT customer_id, name, country, email FROM ${tidy_customers}
