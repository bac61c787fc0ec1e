SELECT playerid AS manager_id, coalesce(player_name, playerid) AS manager_name, yearid::SMALLINT AS season,
    count(DISTINCT teamid) AS teams_managed, sum(coalesce(g, 0))::BIGINT AS games, sum(coalesce(w, 0))::BIGINT AS wins,
    sum(coalesce(l, 0))::BIGINT AS losses, wins - losses AS games_above_500, if(games > 0, wins / games, 0) AS win_pct,
    'lahman' AS source_system
FROM hist_managers LEFT JOIN people_names USING (playerid)
WHERE yearid BETWEEN 1871 AND 2014
GROUP BY playerid, player_name, yearid
