SELECT * EXCLUDE (playerid)
FROM (SELECT * FROM history_player_seasons UNION ALL BY NAME SELECT * FROM feed_player_seasons)
QUALIFY row_number() OVER (PARTITION BY batter, season ORDER BY playerid NULLS FIRST) = 1
    OR NOT EXISTS (FROM pitch_feed)
