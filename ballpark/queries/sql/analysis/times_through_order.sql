WITH meetings AS (
    SELECT season, batter, pitcher, outcome AS events,
        (row_number() OVER (PARTITION BY game_pk, pitcher, batter ORDER BY at_bat_number))::INT AS meeting
    FROM pa_outcomes WHERE batter IS NOT NULL AND pitcher IS NOT NULL
),
batters AS (
    SELECT *, ${rates}
    FROM (SELECT season, batter, count(*) AS plate_appearances, ${outcome_counts} FROM meetings GROUP BY ALL)
),
pitchers AS (
    SELECT *, ${rates}
    FROM (SELECT season, pitcher, count(*) AS plate_appearances, ${outcome_counts} FROM meetings GROUP BY ALL)
),
totals AS (
    SELECT season, meeting, count(*) AS plate_appearances, ${outcome_counts},
        avg(batters.ops) AS batter_ops, avg(pitchers.ops) AS pitcher_ops
    FROM meetings JOIN batters USING (season, batter) JOIN pitchers USING (season, pitcher) GROUP BY ALL
)
SELECT season, meeting, plate_appearances, at_bats, hits, walks, strikeouts, ops, batter_ops, pitcher_ops
FROM (SELECT *, ${rates} FROM totals)
