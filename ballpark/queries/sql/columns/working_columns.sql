CASE WHEN regexp_matches(game_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND game_date >= '0001'
     THEN try_cast(left(game_date, 10) AS DATE) END AS game_date,
if(try_cast(game_pk AS DOUBLE) % 1 = 0, try_cast(game_pk AS BIGINT), NULL) AS game_pk,
if(try_cast(at_bat_number AS DOUBLE) % 1 = 0, try_cast(at_bat_number AS SMALLINT), NULL) AS at_bat_number,
if(try_cast(pitch_number AS DOUBLE) % 1 = 0, try_cast(pitch_number AS TINYINT), NULL) AS pitch_number,
season,
month,
if(try_cast(inning AS DOUBLE) % 1 = 0, try_cast(inning AS TINYINT), NULL) AS inning,
if(try_cast(outs_when_up AS DOUBLE) % 1 = 0, try_cast(outs_when_up AS TINYINT), NULL) AS outs_when_up,
if(try_cast(balls AS DOUBLE) % 1 = 0, try_cast(balls AS TINYINT), NULL) AS balls,
if(try_cast(strikes AS DOUBLE) % 1 = 0, try_cast(strikes AS TINYINT), NULL) AS strikes,
if(try_cast(batter AS DOUBLE) % 1 = 0, try_cast(batter AS BIGINT), NULL) AS batter,
if(try_cast(pitcher AS DOUBLE) % 1 = 0, try_cast(pitcher AS BIGINT), NULL) AS pitcher,
player_name, stand, batting_team, pitch_type, events, bb_type,
if(try_cast(zone AS DOUBLE) % 1 = 0, try_cast(zone AS TINYINT), NULL) AS zone,
nullif(nullif(try_cast(try_cast(
    COLUMNS('^((release|pfx|plate|sz|launch|hc)_.*|v[xyz]0|a[xyz]|effective_speed|hit_distance_sc)$')
AS DOUBLE) AS FLOAT), 'inf'::FLOAT), '-inf'::FLOAT)
