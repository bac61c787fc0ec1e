SELECT *, batted_balls / sum(batted_balls) OVER (PARTITION BY batter, season, stand, bb_type) AS share
FROM (
    SELECT batter, season, stand, bb_type,
        CASE WHEN abs(degrees(atan2(hc_x::DOUBLE - 125, 200 - hc_y::DOUBLE))) <= 15 THEN 'center'
            WHEN hc_x < 125 THEN 'left' ELSE 'right' END AS field,
        count(*) AS batted_balls, count(*) FILTER (events IN ('single', 'double', 'triple', 'home_run')) AS hits
    FROM current_pitches WHERE batter IS NOT NULL AND bb_type IS NOT NULL AND hc_x IS NOT NULL AND hc_y IS NOT NULL
    GROUP BY ALL
)
