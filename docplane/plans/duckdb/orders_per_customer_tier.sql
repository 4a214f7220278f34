SELECT CASE WHEN c._id IS NULL OR c.tier IS NULL THEN 'unknown' ELSE lower(trim(c.tier, ' ')) END AS tier_clean, COUNT(*) AS n_orders, COUNT(DISTINCT c._id) AS n_customers, SUM(o.total) AS sum_total
FROM order_docs o LEFT JOIN customer_docs c ON o.customerId = c._id GROUP BY 1
