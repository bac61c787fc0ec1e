WITH RECURSIVE links AS (SELECT DISTINCT playerid, mapped_batter FROM crosswalk_lines WHERE playerid IS NOT NULL),
reach(playerid, other) AS (
    SELECT playerid, playerid FROM links
    UNION SELECT reach.playerid, b.playerid
    FROM reach JOIN links a ON a.playerid = reach.other JOIN links b ON b.mapped_batter = a.mapped_batter
)
SELECT reach.playerid, min(other) AS cluster_id, count(DISTINCT other) AS player_ids,
    count(DISTINCT mapped_batter) AS targets,
    player_ids = 1 AND targets = 1 AS is_clean
FROM reach JOIN links ON links.playerid = reach.other
GROUP BY reach.playerid
