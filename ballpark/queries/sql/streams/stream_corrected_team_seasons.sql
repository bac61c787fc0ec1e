SELECT team, season, plate_appearances AS pitches, at_bats, hits, home_runs, walks, strikeouts, ops
FROM (
    SELECT *, ${rates}
    FROM (
        SELECT batting_team AS team, season, count(*) AS plate_appearances, ${outcome_counts}
        FROM upsert_pitches GROUP BY ALL
    )
)
