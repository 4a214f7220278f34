WITH f AS (SELECT CASE WHEN strpos(file_name, '_stage1_') > 0 THEN split_part(file_name, '_stage1_', 1) ELSE regexp_replace(file_name, '\.parquet$', '') END AS collection FROM export_files)
SELECT collection_name AS collection FROM source_collections WHERE collection_name NOT IN (SELECT collection FROM f)
