WITH f AS (SELECT DISTINCT CASE WHEN strpos(file_name, '_stage1_') > 0 THEN split_part(file_name, '_stage1_', 1) ELSE regexp_replace(file_name, '\.parquet$', '') END AS collection FROM export_files),
s AS (SELECT COUNT(*) AS source_count FROM source_collections), p AS (SELECT COUNT(*) AS processed_count FROM f),
m AS (SELECT COUNT(*) AS missing_count FROM source_collections WHERE collection_name NOT IN (SELECT collection FROM f)),
mm AS (SELECT COUNT(*) AS matched FROM f WHERE collection IN (SELECT collection_name FROM source_collections)),
t AS (SELECT CAST(SUM(CASE WHEN row_count IS NULL THEN 0 ELSE row_count END) AS BIGINT) AS total_rows, SUM(CASE WHEN row_count IS NULL THEN 0 ELSE size_bytes / 1048576.0 END) AS total_size_mb FROM export_files)
SELECT source_count, processed_count, missing_count, total_rows, total_size_mb, 100.0 * processed_count / source_count AS completion_rate, 100.0 * matched / source_count AS matched_rate FROM s, p, m, mm, t
