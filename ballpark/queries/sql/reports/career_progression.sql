SELECT s.batter, s.season, t.career_year, t.hits AS hits_to_date, t.home_runs AS home_runs_to_date,
    t.ops AS ops_to_date,
    s.ops, earlier.ops AS previous_ops
FROM player_season_metrics s
JOIN (
    SELECT *, ${rates}
    FROM (
        SELECT batter, up_to, count(*)::INT AS career_year, ${summed_counts}
        FROM player_season_metrics JOIN (SELECT batter, season AS up_to FROM player_season_metrics) USING (batter)
        WHERE season <= up_to GROUP BY batter, up_to
    )
) t ON t.batter = s.batter AND t.up_to = s.season
LEFT JOIN player_season_metrics earlier ON earlier.batter = s.batter AND earlier.season = s.season - 1
