SELECT COUNT(*) * 11 AS total_cells, SUM((_id IS NULL)::INT + (name IS NULL)::INT + (email IS NULL)::INT + (tier IS NULL)::INT + (createdAt IS NULL)::INT + (legacy_id IS NULL)::INT + (referrerId IS NULL)::INT + (regionRef IS NULL)::INT + (address IS NULL)::INT + (contacts IS NULL)::INT + (tags IS NULL)::INT) AS null_cells,
100.0 * null_cells / total_cells AS null_pct FROM customer_docs
