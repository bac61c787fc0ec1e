SELECT batter, (row_number() OVER career)::INT AS version, player_name, game_date AS valid_from,
    lead(game_date) OVER career AS valid_to, coalesce(lead(place) OVER career, total + 1) - place AS pitches
FROM (
    SELECT batter, player_name, game_date, row_number() OVER played AS place,
        count(*) OVER (PARTITION BY batter) AS total
    FROM current_pitches
    WHERE batter IS NOT NULL AND player_name IS NOT NULL AND game_date IS NOT NULL
    WINDOW played AS (PARTITION BY batter ORDER BY game_date, game_pk, at_bat_number, pitch_number)
    QUALIFY coalesce(lag(player_name) OVER played <> player_name, true)
)
WINDOW career AS (PARTITION BY batter ORDER BY place)
