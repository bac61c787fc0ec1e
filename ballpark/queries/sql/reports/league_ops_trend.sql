SELECT season, avg(ops) AS league_avg_team_ops FROM team_season_metrics GROUP BY season ORDER BY season DESC LIMIT 3
