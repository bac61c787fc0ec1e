SELECT *, stored_rows AS manifest_rows
FROM (
    SELECT * FROM dimension_sizes
    UNION ALL SELECT 'detail', count(*) FROM pitch_feed
    UNION ALL SELECT 'detail_tracking', count(*) FROM detail_tracking
    UNION ALL SELECT table_name, stored_rows FROM aggregates_only_snapshot
)
