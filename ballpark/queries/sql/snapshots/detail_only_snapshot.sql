SELECT 'detail' AS table_name, season, month, count(*) AS stored_rows FROM normalize_pitches GROUP BY season, month
UNION ALL SELECT 'detail_tracking', season, month, count(*) FROM detail_tracking GROUP BY season, month
UNION ALL SELECT table_name, NULL, NULL, stored_rows FROM dimension_sizes
