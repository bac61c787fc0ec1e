SELECT who[1] AS batter, who[2] AS player_name, ${career_line}
FROM (
    SELECT *, ${rates}
    FROM (
        SELECT [batter, player_name] AS who, ${career_totals}, ${summed_counts}
        FROM player_season_metrics GROUP BY batter, player_name
    )
)
