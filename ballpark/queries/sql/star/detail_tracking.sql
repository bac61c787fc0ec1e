SELECT game_pk, at_bat_number, pitch_number, season, month, ${measures}
FROM normalize_pitches
WHERE list_count([${measures}]) > 0
