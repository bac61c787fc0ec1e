WITH held AS (
    SELECT 'earlier' AS snapshot, * FROM normalize_pitches UNION ALL SELECT 'latest', * FROM refreshed_pitches
),
sizes AS (
    SELECT snapshot, window_end_date,
        count(*) FILTER (events IN ('single', 'double', 'triple', 'home_run')) AS all_hits,
        count(month) AS detail,
        count(*) FILTER (list_count([${measures}]) > 0) AS detail_tracking,
        count(DISTINCT [batter]) FILTER (month IS NOT NULL) AS players,
        count(DISTINCT batting_team) AS teams,
        count(DISTINCT events) AS event_types,
        count(DISTINCT pitch_type) AS pitch_types,
        count(DISTINCT bb_type) AS batted_ball_types,
        count(DISTINCT (batter, season)) FILTER (month IS NOT NULL) AS player_season_metrics,
        players AS player_career_metrics,
        count(DISTINCT (batting_team, season)) FILTER (month IS NOT NULL) AS team_season_metrics,
        count(DISTINCT [batting_team]) FILTER (month IS NOT NULL) AS team_career_metrics,
        0::BIGINT AS manager_season_metrics,
        0::BIGINT AS manager_career_metrics
    FROM (VALUES ('earlier', DATE '2019-08-18'), ('latest', DATE '2019-09-30')) AS runs(snapshot, window_end_date)
    LEFT JOIN held USING (snapshot)
    GROUP BY snapshot, window_end_date
)
SELECT snapshot, table_name, stored_rows, stored_rows AS manifest_rows,
    if(table_name SIMILAR TO '(player|team)_.*_metrics', all_hits, NULL) AS hits, 'statcast' AS dataset, window_end_date
FROM (UNPIVOT sizes ON COLUMNS(* EXCLUDE (snapshot, window_end_date, all_hits)) INTO NAME table_name VALUE stored_rows)
