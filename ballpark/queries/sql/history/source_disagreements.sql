WITH feed AS (
    SELECT batter, season, at_bats AS feed_at_bats, hits AS feed_hits FROM feed_player_seasons WHERE batter IS NOT NULL
),
past AS (
    SELECT batter, season, sum(at_bats)::BIGINT AS hist_at_bats, sum(hits)::BIGINT AS hist_hits
    FROM history_player_seasons GROUP BY ALL
)
SELECT *, CASE WHEN hist_hits IS NULL THEN 'feed_only' WHEN feed_hits IS NULL THEN 'history_only'
               WHEN feed_at_bats = hist_at_bats AND feed_hits = hist_hits THEN 'equal' ELSE 'different' END AS status
FROM feed FULL JOIN past USING (batter, season)
WHERE season IN (SELECT season FROM feed INTERSECT SELECT season FROM past)
