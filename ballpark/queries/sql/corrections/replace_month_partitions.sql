SELECT season, month, count(*) AS stored_rows, count(DISTINCT game_pk) AS games, count(events) AS outcomes,
    max(game_date) AS last_game_date
FROM (
    SELECT * FROM refetched_pitches
    UNION ALL SELECT * FROM normalize_pitches ANTI JOIN refetched_pitches USING (season, month)
)
GROUP BY ALL
