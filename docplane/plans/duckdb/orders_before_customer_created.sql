SELECT o._id AS order_id, c._id AS customer_id, o.placedAt, c.createdAt FROM order_docs o JOIN customer_docs c ON o.customerId = c._id AND o.placedAt < c.createdAt
