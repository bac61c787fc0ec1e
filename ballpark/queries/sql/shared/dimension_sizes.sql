SELECT 'players' AS table_name, count(*) AS stored_rows FROM player_dimension
UNION ALL
SELECT name, count(code)
FROM unnest(['teams', 'event_types', 'pitch_types', 'batted_ball_types']) AS known(name)
LEFT JOIN code_dimensions ON dimension = name
GROUP BY name
