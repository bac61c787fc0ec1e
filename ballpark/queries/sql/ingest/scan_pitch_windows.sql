SELECT strftime(first_day, '%Y-%m') AS window_label,
    greatest(first_day, DATE '2016-04-15') AS start_date, least(final_day, DATE '2018-06-03') AS end_date,
    game_date, game_pk, at_bat_number, pitch_number, season, month, batter, pitcher, batting_team, events
FROM normalize_pitches JOIN calendar_months USING (season, month)
WHERE start_date <= end_date AND (game_date IS NULL OR game_date BETWEEN DATE '2016-04-15' AND DATE '2018-06-03')
