SELECT batter, count(*) AS games, min(played) AS start_date, max(played) AS end_date
FROM (
    SELECT *, count(*) FILTER (hits = 0) OVER (PARTITION BY batter ORDER BY played, game_pk) AS hitless_so_far
    FROM (
        SELECT batter, game_pk, min(game_date) AS played, ${outcome_counts}
        FROM normalize_pitches
        WHERE batter IS NOT NULL AND game_pk IS NOT NULL AND game_date IS NOT NULL
            AND events NOT IN ('walk', 'intent_walk', 'hit_by_pitch', 'sac_bunt', 'sac_fly', 'catcher_interf')
        GROUP BY ALL
    )
)
WHERE hits > 0
GROUP BY batter, hitless_so_far
QUALIFY row_number() OVER (PARTITION BY batter ORDER BY count(*) DESC, hitless_so_far) = 1
