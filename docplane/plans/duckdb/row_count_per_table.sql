SELECT 'order_docs' AS table_name, COUNT(*) AS n FROM order_docs UNION ALL SELECT 'customer_docs' AS table_name, COUNT(*) AS n FROM customer_docs UNION ALL SELECT 'product_docs' AS table_name, COUNT(*) AS n FROM product_docs UNION ALL SELECT 'raw_docs' AS table_name, COUNT(*) AS n FROM raw_docs UNION ALL SELECT 'run_log_lines' AS table_name, COUNT(*) AS n FROM run_log_lines UNION ALL SELECT 'source_collections' AS table_name, COUNT(*) AS n FROM source_collections UNION ALL SELECT 'export_files' AS table_name, COUNT(*) AS n FROM export_files
