-- The pitches after the weekly refresh. Carried ones bear their batter's name in the earlier snapshot.
WITH reloaded AS (
    SELECT season, month FROM calendar_months
    WHERE first_day >= DATE '2019-07-01' OR first_day NOT IN (SELECT date_trunc('month', window_start) FROM pitch_feed)
)
SELECT * FROM refetched_pitches SEMI JOIN reloaded USING (season, month)
UNION ALL
SELECT p.* REPLACE (d.player_name AS player_name, d.stand AS stand)
FROM normalize_pitches p JOIN player_dimension d ON d.batter IS NOT DISTINCT FROM p.batter
ANTI JOIN reloaded USING (season, month)
