SELECT season, month, first_day AS start_date, least(final_day, DATE '2019-09-16') AS end_date,
    mark IS NULL OR NOT is_stored AS is_missing,
    coalesce(first_day >= date_trunc('month', mark) - INTERVAL 1 MONTH, false) AS is_trailer
FROM (
    SELECT *, first_day IN (SELECT date_trunc('month', window_start) FROM pitch_feed) AS is_stored,
        (SELECT high_water_mark FROM latest_snapshots WHERE dataset_prefix = 'baseball') AS mark
    FROM calendar_months
)
WHERE is_missing OR is_trailer
