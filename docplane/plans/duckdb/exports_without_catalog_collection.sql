WITH f AS (SELECT DISTINCT CASE WHEN strpos(file_name, '_stage1_') > 0 THEN split_part(file_name, '_stage1_', 1) ELSE regexp_replace(file_name, '\.parquet$', '') END AS collection FROM export_files)
SELECT collection FROM f WHERE collection NOT IN (SELECT collection_name FROM source_collections)
