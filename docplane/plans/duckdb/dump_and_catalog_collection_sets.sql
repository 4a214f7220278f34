WITH a AS (SELECT DISTINCT collection AS name FROM raw_docs), b AS (SELECT DISTINCT collection_name AS name FROM source_collections)
SELECT 'union' AS op, name FROM (SELECT name FROM a UNION SELECT name FROM b) UNION ALL SELECT 'intersect', name FROM (SELECT name FROM a INTERSECT SELECT name FROM b)
UNION ALL SELECT 'raw_except_catalog', name FROM (SELECT name FROM a EXCEPT SELECT name FROM b) UNION ALL SELECT 'catalog_except_raw', name FROM (SELECT name FROM b EXCEPT SELECT name FROM a)
