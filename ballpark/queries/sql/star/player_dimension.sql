SELECT batter, player_name, stand
FROM normalize_pitches
QUALIFY row_number() OVER (PARTITION BY batter ORDER BY ${last_played_first}) = 1
