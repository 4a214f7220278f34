SELECT _id, total, CASE WHEN total < 100 THEN 'low' WHEN total < 300 THEN 'mid' ELSE 'high' END AS band,
CASE WHEN regexp_full_match(shipping.address.zip, '[0-9]+') THEN TRY_CAST(shipping.address.zip AS INTEGER) END AS zip_num
FROM order_docs WHERE lower(trim(status, ' ')) IN ('shipped','delivered') AND total BETWEEN 50 AND 500 AND currency ILIKE 'eur%' AND shipping IS NOT NULL
