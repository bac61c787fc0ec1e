SELECT team, week_start, plate_appearances AS pitches, at_bats, hits, home_runs, walks, strikeouts, ops
FROM (
    SELECT *, ${rates}
    FROM (
        SELECT batting_team AS team, date_trunc('week', game_date)::DATE AS week_start, count(*) AS plate_appearances,
            ${outcome_counts}
        FROM normalize_pitches WHERE game_date IS NOT NULL GROUP BY ALL
    )
)
