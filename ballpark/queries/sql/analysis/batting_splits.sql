SELECT batter, season, split, split_value, plate_appearances AS outcomes, at_bats, hits, home_runs, walks, strikeouts,
    avg, obp, slg, ops
FROM (
    SELECT *, ${rates}
    FROM (
        SELECT batter, season, split, split_value, count(*) AS plate_appearances, ${outcome_counts}
        FROM (
            SELECT batter, season, events, unnest(['stand', 'pitch_type', 'inning', 'outs_when_up', 'all']) AS split,
                unnest([stand, pitch_type, inning::VARCHAR, outs_when_up::VARCHAR, 'all']) AS split_value
            FROM normalize_pitches WHERE batter IS NOT NULL AND events IS NOT NULL
        ) GROUP BY ALL
    )
)
