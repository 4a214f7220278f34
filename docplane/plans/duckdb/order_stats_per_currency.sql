SELECT currency, COUNT(*) AS n, COUNT(DISTINCT customerId) AS n_customers, SUM(total) AS sum_total, AVG(total) AS avg_total, MIN(total) AS min_total, MAX(total) AS max_total,
COUNT(*) FILTER (WHERE lower(trim(status, ' ')) = 'cancelled') AS n_cancelled FROM order_docs GROUP BY currency HAVING COUNT(*) >= 5
