WITH days AS (SELECT pitcher, game_date, count(*) AS pitches FROM current_pitches GROUP BY ALL)
SELECT pitcher, d.game_date, d.pitches, (min(nullif(d.game_date - e.game_date, 0)) - 1)::INT AS rest_days,
    (sum(e.pitches) FILTER (d.game_date - e.game_date < 7))::BIGINT AS pitches_7d,
    (sum(e.pitches) FILTER (d.game_date - e.game_date < 28))::BIGINT AS pitches_28d
FROM days d JOIN days e USING (pitcher)
WHERE e.game_date <= d.game_date
GROUP BY ALL
