SELECT * FROM (SELECT * FROM history_team_seasons UNION ALL SELECT * FROM feed_team_seasons)
QUALIFY row_number() OVER (PARTITION BY team, season ORDER BY source_system <> 'lahman') = 1
