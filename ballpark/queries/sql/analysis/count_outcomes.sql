SELECT season, balls, strikes, plate_appearances, at_bats, hits, walks, strikeouts, avg, obp, slg, ops
FROM (
    SELECT *, ${rates}
    FROM (
        SELECT season, balls, strikes, count(*) AS plate_appearances, ${outcome_counts}
        FROM (SELECT game_pk, at_bat_number, season, outcome AS events FROM pa_outcomes)
        JOIN (
            SELECT DISTINCT game_pk, at_bat_number, balls, strikes FROM current_pitches
        ) USING (game_pk, at_bat_number)
        WHERE balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2 GROUP BY ALL
    )
)
