SELECT COUNT(*) AS n FROM raw_docs
