WITH l AS (SELECT 'customerId' AS "column", customerId AS value FROM order_docs UNION ALL SELECT 'status', status FROM order_docs UNION ALL SELECT 'currency', currency FROM order_docs UNION ALL SELECT '_id', _id FROM order_docs),
c AS (SELECT "column", value, COUNT(*) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL), k AS (SELECT "column" FROM c GROUP BY "column" HAVING COUNT(*) <= 20)
SELECT "column", value, count, CAST(rank AS INTEGER) AS rank FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS rank FROM c WHERE "column" IN (SELECT "column" FROM k)) WHERE rank <= 10
