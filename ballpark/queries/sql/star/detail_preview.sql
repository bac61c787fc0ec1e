SELECT p.game_date, p.game_pk, p.at_bat_number, p.pitch_number, p.batter, p.event_code, d.player_name,
    c.value AS event, t.launch_speed
FROM (
    SELECT *
    FROM detail_core
    ORDER BY game_pk, at_bat_number, pitch_number, season, month, game_date, batter, event_code LIMIT 10
) p
JOIN player_dimension d ON d.batter IS NOT DISTINCT FROM p.batter
LEFT JOIN code_dimensions c ON c.dimension = 'event_types' AND c.code = p.event_code
LEFT JOIN detail_tracking t ON t.game_pk IS NOT DISTINCT FROM p.game_pk
    AND t.at_bat_number IS NOT DISTINCT FROM p.at_bat_number AND t.pitch_number IS NOT DISTINCT FROM p.pitch_number
    AND t.season = p.season AND t.month = p.month
