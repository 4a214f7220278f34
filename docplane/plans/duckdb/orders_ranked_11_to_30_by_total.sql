SELECT _id, total, CAST(pos AS INTEGER) AS pos FROM (SELECT _id, total, ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, _id) AS pos FROM order_docs) WHERE pos BETWEEN 11 AND 30
