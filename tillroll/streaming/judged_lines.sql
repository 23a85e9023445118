SELECT entity, source_file, raw_line, accepted FROM ${delivered_csv_lines}
UNION ALL
SELECT entity, source_file, raw_line, accepted FROM ${delivered_sales_lines}
