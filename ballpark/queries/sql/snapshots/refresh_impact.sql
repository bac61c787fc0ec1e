WITH names AS (
    SELECT batter AS named, player_name FROM refreshed_pitches
    QUALIFY row_number() OVER (PARTITION BY batter ORDER BY ${last_played_first}) = 1
),
compared AS (
    SELECT coalesce(b.batter, a.batter::VARCHAR) AS batter, coalesce(b.season, a.season) AS season,
        coalesce(a.plate_appearances, 0) - coalesce(b.plate_appearances, 0) AS plate_appearances_change,
        coalesce(a.at_bats, 0) - coalesce(b.at_bats, 0) AS at_bats_change,
        coalesce(a.hits, 0) - coalesce(b.hits, 0) AS hits_change,
        coalesce(a.singles, 0) - coalesce(b.singles, 0) AS singles_change,
        coalesce(a.doubles, 0) - coalesce(b.doubles, 0) AS doubles_change,
        coalesce(a.triples, 0) - coalesce(b.triples, 0) AS triples_change,
        coalesce(a.home_runs, 0) - coalesce(b.home_runs, 0) AS home_runs_change,
        coalesce(a.walks, 0) - coalesce(b.walks, 0) AS walks_change,
        coalesce(a.strikeouts, 0) - coalesce(b.strikeouts, 0) AS strikeouts_change,
        coalesce(a.sac_flies, 0) - coalesce(b.sac_flies, 0) AS sac_flies_change,
        b.ops AS ops_before, a.ops AS ops_after, b.player_name AS name_before, a.player_name AS name_after
    FROM feed_player_seasons b
    FULL JOIN (FROM refreshed_player_seasons JOIN names ON named IS NOT DISTINCT FROM batter) a
        ON b.batter IS NOT DISTINCT FROM a.batter::VARCHAR AND b.season = a.season
)
SELECT batter, season,
    CASE
        WHEN ops_before IS NULL THEN 'added'
        WHEN ops_after IS NULL THEN 'removed'
        WHEN list_distinct([
            plate_appearances_change, at_bats_change, hits_change, singles_change, doubles_change, triples_change,
            home_runs_change, walks_change, strikeouts_change, sac_flies_change
        ]) <> [0] THEN 'changed'
        WHEN name_before IS DISTINCT FROM name_after THEN 'renamed'
    END AS change,
    * EXCLUDE (batter, season)
FROM compared WHERE change IS NOT NULL
