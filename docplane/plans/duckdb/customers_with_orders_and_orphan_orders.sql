SELECT 'semi' AS kind, _id AS id FROM customer_docs c WHERE EXISTS (SELECT 1 FROM order_docs o WHERE o.customerId = c._id)
UNION ALL SELECT 'anti', _id FROM order_docs o WHERE customerId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_docs c WHERE c._id = o.customerId)
