SELECT (row_number() OVER (ORDER BY ops DESC, team))::INT AS position, team, season, plate_appearances, avg, obp, slg,
    ops
FROM team_season_metrics
WHERE season = (SELECT max(season) FROM team_season_metrics)
QUALIFY position <= 15
