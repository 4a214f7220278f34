SELECT _id, customerId, CAST(ROW_NUMBER() OVER (PARTITION BY customerId ORDER BY placedAt, _id) AS INTEGER) AS seq,
LAG(placedAt) OVER (PARTITION BY customerId ORDER BY placedAt, _id) AS prev_placed,
SUM(total) OVER (PARTITION BY customerId ORDER BY placedAt, _id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
(SELECT COUNT(*) FROM order_docs p WHERE p.customerId = o.customerId AND p.placedAt BETWEEN o.placedAt - INTERVAL 30 DAY AND o.placedAt) AS orders_30d
FROM order_docs o WHERE customerId IS NOT NULL AND placedAt IS NOT NULL
