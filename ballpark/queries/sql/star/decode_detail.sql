SELECT p.game_date, p.game_pk, p.at_bat_number, p.pitch_number, p.season, p.month, p.batter, d.player_name,
    p.batting_team AS team, p.events AS event, p.pitch_type, p.bb_type, t.release_speed, t.launch_speed, t.launch_angle
FROM normalize_pitches p
JOIN player_dimension d ON d.batter IS NOT DISTINCT FROM p.batter
LEFT JOIN detail_tracking t ON t.game_pk IS NOT DISTINCT FROM p.game_pk
    AND t.at_bat_number IS NOT DISTINCT FROM p.at_bat_number AND t.pitch_number IS NOT DISTINCT FROM p.pitch_number
    AND t.season = p.season AND t.month = p.month
