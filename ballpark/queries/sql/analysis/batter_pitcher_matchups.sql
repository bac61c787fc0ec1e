WITH records AS (
    SELECT *, ${rates}
    FROM (
        SELECT batter, pitcher, grouping(pitcher) = 1 AS is_overall, count(*) AS pitches,
            ${turns_at_bat} AS plate_appearances,
            ${outcome_counts}, max(game_date) AS last_met
        FROM normalize_pitches GROUP BY GROUPING SETS ((batter, pitcher), (batter))
    )
)
SELECT batter, pitcher, pitches, plate_appearances, at_bats, hits, home_runs, walks, strikeouts, ops, batter_ops,
    last_met
FROM records JOIN (SELECT batter, ops AS batter_ops FROM records WHERE is_overall) USING (batter)
WHERE pitcher IS NOT NULL
