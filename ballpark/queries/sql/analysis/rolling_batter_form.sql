WITH outcomes AS (SELECT batter, game_date AS played, events FROM normalize_pitches WHERE events IS NOT NULL)
SELECT batter, game_date, days_played, at_bats, hits, home_runs, walks, avg, obp, slg, ops
FROM (
    SELECT *, ${rates}
    FROM (
        SELECT batter, game_date, count(DISTINCT played) AS days_played, count(*) AS plate_appearances,
            ${outcome_counts}
        FROM outcomes JOIN (SELECT DISTINCT batter, played AS game_date FROM outcomes) USING (batter)
        WHERE played BETWEEN game_date - 29 AND game_date GROUP BY ALL
    )
)
