SELECT season, month, measure, count(*) AS pitches, count(value) AS filled, count(value) / count(*) AS filled_share,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT season, month, ${measures} FROM normalize_pitches)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (season, month))))
GROUP BY ALL
