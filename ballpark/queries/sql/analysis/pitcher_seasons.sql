SELECT *, ${rates}
FROM (
    SELECT pitcher, season, count(*) AS pitches, count(DISTINCT game_pk) AS games, ${turns_at_bat} AS plate_appearances,
        ${outcome_counts}
    FROM normalize_pitches WHERE pitcher IS NOT NULL GROUP BY ALL
)
