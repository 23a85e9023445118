FROM ${sales_by_country}
