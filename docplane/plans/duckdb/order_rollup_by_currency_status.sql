SELECT currency, status_clean, CAST(GROUPING(currency, status_clean) AS INTEGER) AS level, COUNT(*) AS n, SUM(total) AS sum_total
FROM (SELECT currency, lower(trim(status, ' ')) AS status_clean, total FROM order_docs) GROUP BY ROLLUP(currency, status_clean)
