WITH sides AS (
    SELECT team, season, side, count(*) AS outcomes, ${outcome_counts}
    FROM (
        SELECT unnest([home_team, away_team]) AS team, unnest(['home', 'road']) AS side,
            year(window_start)::SMALLINT AS season, events
        FROM pitch_feed WHERE events IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    )
    GROUP BY team, season, side
)
SELECT team, season, coalesce(h.outcomes, 0) AS home_outcomes, coalesce(r.outcomes, 0) AS road_outcomes,
    100 * (h.hits / h.outcomes) / nullif(r.hits / r.outcomes, 0) AS hit_factor,
    100 * (h.home_runs / h.outcomes) / nullif(r.home_runs / r.outcomes, 0) AS home_run_factor,
    100 * (h.walks / h.outcomes) / nullif(r.walks / r.outcomes, 0) AS walk_factor,
    100 * (h.strikeouts / h.outcomes) / nullif(r.strikeouts / r.outcomes, 0) AS strikeout_factor
FROM (FROM sides WHERE side = 'home') h FULL JOIN (FROM sides WHERE side = 'road') r USING (team, season)
