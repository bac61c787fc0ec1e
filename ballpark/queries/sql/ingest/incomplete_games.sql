WITH thrown AS (
    SELECT game_pk, at_bat_number, pitch_number, min(season || '-' || month) AS delivered,
        row_number() OVER (PARTITION BY game_pk ORDER BY at_bat_number, pitch_number) AS place
    FROM normalize_pitches WHERE game_pk IS NOT NULL AND at_bat_number > 0 AND pitch_number > 0
    GROUP BY game_pk, at_bat_number, pitch_number
),
steps AS (
    SELECT b.game_pk, least(a.delivered, b.delivered) AS window_label, greatest(a.delivered, b.delivered) AS until,
        greatest(b.at_bat_number - coalesce(a.at_bat_number, 0) - 1, 0) AS turns,
        b.pitch_number - if(a.at_bat_number = b.at_bat_number, a.pitch_number, 0) - 1 AS pitches
    FROM thrown b LEFT JOIN thrown a ON a.game_pk = b.game_pk AND a.place = b.place - 1
)
SELECT game_pk, window_label, max(until) AS until_label, sum(turns)::BIGINT AS lost_turns,
    sum(pitches)::BIGINT AS lost_pitches
FROM steps WHERE turns > 0 OR pitches > 0
GROUP BY game_pk, window_label
