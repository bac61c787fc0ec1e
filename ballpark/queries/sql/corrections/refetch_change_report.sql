WITH later AS (
    SELECT * EXCLUDE (download, in_download, overall)
    FROM ranked_versions WHERE download = 'refetch' AND in_download = 1
),
sides AS (
    SELECT 'new' AS side, * FROM later
    UNION ALL SELECT 'old', * FROM current_pitches SEMI JOIN later USING (season, month)
),
cells AS (
    UNPIVOT (
        SELECT side, game_pk, at_bat_number, pitch_number,
            [replace(COLUMNS(* EXCLUDE (side, game_pk, at_bat_number, pitch_number))::VARCHAR || '|', '-0.0|', '0.0|')]
        FROM sides
    ) ON COLUMNS(* EXCLUDE (side, game_pk, at_bat_number, pitch_number))
),
differing AS (
    SELECT game_pk, at_bat_number, pitch_number, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM (
        SELECT game_pk, at_bat_number, pitch_number, name
        FROM cells GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT value) > 1
    )
    GROUP BY ALL
)
SELECT game_pk, at_bat_number, pitch_number,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'new' THEN 'added' ELSE 'removed' END AS change,
    changed_columns,
    min(events) FILTER (side = 'old') AS old_event,
    min(events) FILTER (side = 'new') AS new_event
FROM sides LEFT JOIN differing USING (game_pk, at_bat_number, pitch_number)
GROUP BY game_pk, at_bat_number, pitch_number, changed_columns
HAVING count(*) = 1 OR changed_columns IS NOT NULL
