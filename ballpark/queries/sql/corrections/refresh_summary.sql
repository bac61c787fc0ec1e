SELECT season, count(*) AS windows, count(*) FILTER (month BETWEEN '03' AND '10') AS in_season,
    windows - in_season AS off_season, min(start_date) AS first_date, max(end_date) AS last_date,
    (date_diff('month', first_date, last_date) + 1)::INT AS months_spanned
FROM refresh_plan GROUP BY season
