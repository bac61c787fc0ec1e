-- Reloading a month that did not change alters nothing, so every month that the source delivers may be taken from it.
WITH reloaded AS (
    SELECT season, month FROM calendar_months
    WHERE first_day >= DATE '2019-07-01' OR first_day IN (SELECT date_trunc('month', window_start) FROM pitch_refetch)
)
SELECT ${core_fact}, batting_team AS team, events AS event
FROM (
    SELECT * FROM refetched_pitches SEMI JOIN reloaded USING (season, month)
    UNION ALL
    SELECT * FROM normalize_pitches ANTI JOIN reloaded USING (season, month)
)
