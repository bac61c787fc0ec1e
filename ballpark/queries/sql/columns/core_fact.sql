game_date, game_pk, at_bat_number, pitch_number, season, month, inning, outs_when_up, balls, strikes, batter, pitcher,
if(batting_team IS NULL, NULL, dense_rank() OVER (ORDER BY batting_team))::TINYINT AS batting_team_id,
if(events IS NULL, NULL, dense_rank() OVER (ORDER BY events))::TINYINT AS event_code,
if(pitch_type IS NULL, NULL, dense_rank() OVER (ORDER BY pitch_type))::TINYINT AS pitch_type_code,
if(bb_type IS NULL, NULL, dense_rank() OVER (ORDER BY bb_type))::TINYINT AS bb_type_code,
zone
