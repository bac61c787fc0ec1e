SELECT season, month, count(*) AS detail_rows, count(coalesce(${measures})) AS tracking_rows,
    'season=' || season AS folder, 'zstd' AS compression
FROM normalize_pitches GROUP BY season, month
