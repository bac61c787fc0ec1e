SELECT arrival_date, count(*) AS rows_landed, count(*) - count(game_date) AS undated_rows,
    count(*) FILTER (arrival_date - game_date > 7) AS late_rows,
    count(*) FILTER (12 * (year(arrival_date) - season) + month(arrival_date) - month::INT >= 2) AS beyond_trailer_rows,
    max(arrival_date - game_date)::INT AS max_delay_days
FROM (SELECT *, fetched_at::DATE AS arrival_date FROM delivered_pitches WHERE download = 'feed')
GROUP BY arrival_date
