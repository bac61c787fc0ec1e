-- Player seasons of the history up to 2019, so also those that overlap the feed.
SELECT playerid, coalesce(mapped_batter, 'lahman:' || playerid) AS batter,
    coalesce(n.player_name, playerid) AS player_name,
    s.* EXCLUDE (playerid), ${rates}, 'lahman' AS source_system
FROM (SELECT playerid, season, ${summed_counts} FROM history_lines GROUP BY playerid, season) s
LEFT JOIN people_names n USING (playerid)
LEFT JOIN resolve_id_mapping USING (playerid)
