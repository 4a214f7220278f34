WITH d AS (SELECT line_id, trim(doc, ' 	
') AS t FROM raw_docs WHERE collection = 'reviews'),
j AS (SELECT line_id, t::JSON AS j FROM d WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT')
SELECT line_id, TRY_CAST(j->>'$.rating' AS INTEGER) AS rating, CAST(COALESCE(json_array_length(j, '$.votes'), 0) AS INTEGER) AS n_votes,
CAST((SELECT COUNT(*) FROM (SELECT unnest(json_extract(j, '$.votes[*].up')) AS u) WHERE u::VARCHAR = 'true') AS INTEGER) AS up_votes, j->>'$.images[0]' AS first_image FROM j
