WITH sides AS (SELECT -1 AS sign, * FROM normalize_pitches UNION ALL SELECT 1, * FROM refetched_pitches),
core AS (
    SELECT * EXCLUDE (sign, player_name, stand, ${measures}), sum(sign) AS surplus FROM sides GROUP BY ALL
),
tracking AS (
    SELECT season, month, game_pk, at_bat_number, pitch_number, ${measures}, sum(sign) AS surplus
    FROM sides WHERE coalesce(${measures}) IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT season, month, count(*) FILTER (sign < 0) AS stored_rows, count(*) FILTER (sign > 0) AS source_rows
    FROM sides GROUP BY ALL
)
SELECT season, month, stored_rows, source_rows,
    EXISTS (FROM core c WHERE c.season = m.season AND c.month = m.month AND surplus <> 0) AS core_changed,
    EXISTS (FROM tracking t WHERE t.season = m.season AND t.month = m.month AND surplus <> 0) AS tracking_changed,
    first_day IS NOT NULL AND (first_day >= DATE '2019-07-01' OR stored_rows = 0) AS is_planned
FROM months m LEFT JOIN calendar_months USING (season, month)
WHERE source_rows > 0
