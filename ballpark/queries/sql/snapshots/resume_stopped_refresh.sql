SELECT phase, season, month, count(*) AS detail_rows, count(coalesce(${measures})) AS tracking_rows,
    count(*) FILTER (events IN ('single', 'double', 'triple', 'home_run')) AS hits
FROM (SELECT 'stopped' AS phase, * FROM normalize_pitches UNION ALL SELECT 'resumed', * FROM refreshed_pitches)
GROUP BY ALL
