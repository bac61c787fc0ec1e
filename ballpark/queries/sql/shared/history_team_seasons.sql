-- Team seasons of the history up to 2019, so also those that overlap the feed.
SELECT *, ${rates}, 'lahman' AS source_system
FROM (SELECT team, season, ${summed_counts} FROM history_lines GROUP BY team, season)
