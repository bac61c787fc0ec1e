SELECT season, (row_number() OVER (PARTITION BY season ORDER BY p.ops DESC, batter))::INT AS position, batter,
    player_name,
    p.plate_appearances, p.ops,
    if(league.obp > 0 AND league.slg > 0, 100 * (p.obp / league.obp + p.slg / league.slg - 1), NULL) AS ops_plus,
    source_system
FROM player_season_metrics p
JOIN (
    SELECT season, ${rates} FROM (SELECT season, ${summed_counts} FROM player_season_metrics GROUP BY season)
) league USING (season)
WHERE p.plate_appearances >= 502
QUALIFY position <= 10
