SELECT game_pk, at_bat_number, season, game_date, batter, pitcher, batting_team, pitches, outcome,
    if(outcome NOT IN ('walk', 'intent_walk', 'hit_by_pitch', 'sac_bunt', 'sac_fly', 'catcher_interf'), 1, 0)
        AS is_at_bat,
    if(outcome IN ('single', 'double', 'triple', 'home_run'), 1, 0) AS is_hit,
    if(outcome IN ('walk', 'intent_walk'), 1, 0) AS is_walk,
    if(outcome IN ('strikeout', 'strikeout_double_play'), 1, 0) AS is_strikeout,
    coalesce(list_position(['single', 'double', 'triple', 'home_run'], outcome), 0) AS total_bases,
    pitch_sequence
FROM current_pitches
JOIN (
    SELECT game_pk, at_bat_number, max(pitch_number) AS pitch_number, count(*) AS pitches,
        last(events ORDER BY pitch_number) FILTER (events IS NOT NULL) AS outcome,
        string_agg(coalesce(pitch_type, '?'), '-' ORDER BY pitch_number) AS pitch_sequence
    FROM current_pitches GROUP BY game_pk, at_bat_number
) USING (game_pk, at_bat_number, pitch_number)
