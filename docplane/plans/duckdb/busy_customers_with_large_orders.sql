WITH per AS (SELECT customerId, COUNT(*) AS n FROM order_docs WHERE customerId IS NOT NULL GROUP BY customerId)
SELECT c._id AS customer_id, per.n AS n_orders FROM customer_docs c JOIN per ON per.customerId = c._id
WHERE per.n > (SELECT AVG(n) FROM per) AND EXISTS (SELECT 1 FROM order_docs o WHERE o.customerId = c._id AND o.total > 500)
