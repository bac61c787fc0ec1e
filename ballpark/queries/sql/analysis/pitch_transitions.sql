SELECT pitcher, a.pitch_type AS from_type, b.pitch_type AS to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher, a.pitch_type) AS share
FROM current_pitches a JOIN current_pitches b USING (game_pk, at_bat_number, pitcher)
WHERE b.pitch_number = a.pitch_number::INT + 1 AND a.pitch_type IS NOT NULL AND b.pitch_type IS NOT NULL
GROUP BY pitcher, a.pitch_type, b.pitch_type
