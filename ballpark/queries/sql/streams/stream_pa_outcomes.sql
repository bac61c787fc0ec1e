SELECT game_pk, at_bat_number, batter, pitches, outcome, pitch_sequence,
    numbers = range(1, pitches + 1) AND ended AS is_complete
FROM pa_outcomes
JOIN (
    SELECT game_pk, at_bat_number, list(pitch_number ORDER BY pitch_number) AS numbers,
        last(events ORDER BY pitch_number) IS NOT NULL AS ended
    FROM current_pitches GROUP BY ALL
) USING (game_pk, at_bat_number)
