SELECT * FROM (SELECT * FROM hist_team_seasons UNION ALL SELECT * FROM feed_team_seasons)
QUALIFY row_number() OVER (PARTITION BY team, season ORDER BY source_system <> 'statcast') = 1
