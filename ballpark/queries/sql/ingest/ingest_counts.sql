SELECT season, month, first_day AS start_date, least(final_day, DATE '2019-08-18') AS end_date,
    coalesce(loaded, 0) AS rows_loaded, coalesce(undated, 0) AS undated_rows,
    coalesce(sum(loaded) OVER (), 0)::BIGINT AS total_rows
FROM calendar_months
LEFT JOIN (
    SELECT season, month, count(*) AS loaded, count(*) - count(game_date) AS undated FROM normalize_pitches GROUP BY ALL
) USING (season, month)
WHERE first_day <= DATE '2019-08-18'
