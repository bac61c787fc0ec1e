CASE WHEN regexp_full_match(
    COLUMNS(* EXCLUDE (origin, season, month, game_date, player_name, stand, batting_team, pitch_type, events,
        bb_type))::VARCHAR,
    ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
THEN COLUMNS(* EXCLUDE (origin, season, month, game_date, player_name, stand, batting_team, pitch_type, events,
    bb_type))::VARCHAR END,
origin, season, month, game_date, player_name, stand, batting_team, pitch_type, events, bb_type
