WITH o AS (SELECT customerId AS id, COUNT(*) AS n_orders FROM order_docs WHERE customerId IS NOT NULL GROUP BY customerId)
SELECT COALESCE(o.id, c._id) AS id, COALESCE(o.n_orders, 0) AS n_orders, o.id IS NOT NULL AS in_orders, c._id IS NOT NULL AS in_customers FROM o FULL OUTER JOIN customer_docs c ON o.id = c._id
