SELECT (row_number() OVER (ORDER BY ops DESC, batter))::INT AS position, batter, player_name, season, plate_appearances,
    avg, obp, slg, ops
FROM player_season_metrics
WHERE season = (SELECT max(season) FROM player_season_metrics)
QUALIFY position <= 20
