SELECT *, CASE WHEN history_last IS NULL THEN 'feed_only' WHEN feed_first IS NOT NULL THEN 'shared'
               WHEN history_last >= 2015 THEN 'history_only' ELSE 'ended' END AS status
FROM (SELECT team, min(season) AS history_first, max(season) AS history_last FROM history_lines GROUP BY team)
FULL JOIN (SELECT team, min(season) AS feed_first, max(season) AS feed_last FROM feed_team_seasons GROUP BY team)
    USING (team)
WHERE team IS NOT NULL
