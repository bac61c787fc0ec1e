SELECT 'table_rows' AS section,
    list_position(['player_season_metrics', 'player_career_metrics', 'team_season_metrics', 'team_career_metrics'],
        table_name) AS position,
    table_name AS label, NULL::SMALLINT AS season, stored_rows::DOUBLE AS value
FROM aggregates_only_snapshot WHERE table_name NOT LIKE 'manager%'
UNION ALL SELECT 'ops_leaders', position, player_name, season, ops FROM ops_leaders
UNION ALL SELECT 'team_leaders', position, team, season, ops FROM team_leaders
UNION ALL SELECT 'team_history', position, team, season, ops FROM team_history
UNION ALL SELECT 'league_ops_trend', (row_number() OVER (ORDER BY season))::INT, NULL, season, league_avg_team_ops
FROM league_ops_trend
