SELECT season, month, greatest(first_day, DATE '2018-04-15') AS start_date,
    least(final_day, DATE '2018-06-03') AS end_date,
    coalesce(found, 0) AS source_rows, least(source_rows, 5000) AS stored_rows
FROM calendar_months
LEFT JOIN (
    SELECT season, month, count(*) AS found FROM normalize_pitches
    WHERE game_date IS NULL OR game_date BETWEEN DATE '2018-04-15' AND DATE '2018-06-03' GROUP BY ALL
) USING (season, month)
WHERE start_date <= end_date
