SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY value))::TINYINT AS code, value
FROM (
    SELECT 'teams' AS dimension, batting_team AS value FROM normalize_pitches
    UNION SELECT 'event_types', events FROM normalize_pitches
    UNION SELECT 'pitch_types', pitch_type FROM normalize_pitches
    UNION SELECT 'batted_ball_types', bb_type FROM normalize_pitches
)
WHERE value IS NOT NULL
