SELECT *, 100 * "rows" / total AS "percent"
FROM (
    SELECT source_system, count(*) AS "rows", (sum(count(*)) OVER ())::BIGINT AS total
    FROM player_season_metrics GROUP BY source_system
)
