SELECT year(day)::SMALLINT AS season, strftime(day, '%m') AS month, day::DATE AS first_day, last_day(day) AS final_day
FROM generate_series(DATE '2015-01-01', DATE '2019-09-01', INTERVAL 1 MONTH) AS days(day)
