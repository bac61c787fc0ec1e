SELECT table_name, stored_rows, coalesce(total, 0)::BIGINT AS total, NULL::VARCHAR AS detail_path
FROM (
    SELECT 'player_season_metrics' AS table_name, count(*) AS stored_rows, sum(hits) AS total FROM player_season_metrics
    UNION ALL SELECT 'player_career_metrics', count(*), sum(career_hits) FROM player_career_metrics
    UNION ALL SELECT 'team_season_metrics', count(*), sum(hits) FROM team_season_metrics
    UNION ALL SELECT 'team_career_metrics', count(*), sum(career_hits) FROM team_career_metrics
    UNION ALL SELECT 'manager_season_metrics', count(*), sum(wins) FROM manager_season_metrics
    UNION ALL SELECT 'manager_career_metrics', count(*), sum(career_wins) FROM manager_career_metrics
)
