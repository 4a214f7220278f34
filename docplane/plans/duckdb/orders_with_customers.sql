SELECT o._id AS order_id, c._id AS customer_id, c.name, c.tier, o.total, o.placedAt FROM order_docs o JOIN customer_docs c ON o.customerId = c._id
