SELECT entity, source_system, season, count(*) AS "rows",
    row_number() OVER (PARTITION BY entity ORDER BY season, source_system) > count(*)
        OVER (PARTITION BY entity) - 10 AS in_tail
FROM (
    SELECT 'player' AS entity, source_system, season FROM player_season_metrics
    UNION ALL SELECT 'team', source_system, season FROM team_season_metrics
)
GROUP BY entity, source_system, season
