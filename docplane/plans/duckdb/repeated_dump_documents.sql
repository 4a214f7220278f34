SELECT CAST(COALESCE(SUM(c - 1), 0) AS BIGINT) AS duplicate_rows FROM (SELECT collection, doc, COUNT(*) AS c FROM raw_docs GROUP BY ALL)
