SELECT status, COUNT(*) AS n FROM order_docs GROUP BY status
