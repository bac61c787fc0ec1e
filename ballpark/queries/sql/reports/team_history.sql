SELECT (row_number() OVER (ORDER BY season))::INT AS position, team, season, plate_appearances, avg, obp, slg, ops,
    source_system
FROM (SELECT * FROM team_season_metrics WHERE team = 'BEX' ORDER BY season DESC LIMIT 10)
