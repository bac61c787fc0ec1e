SELECT batter, season, count(*) AS batted_balls, avg(launch_speed) AS avg_launch_speed,
    median(launch_speed::DOUBLE) AS median_launch_speed, max(launch_speed) AS max_launch_speed,
    avg(launch_angle) AS avg_launch_angle,
    avg((launch_speed >= 95)::INT) AS hard_hit_rate, avg((bb_type = 'ground_ball')::INT) AS ground_ball_rate
FROM normalize_pitches WHERE batter IS NOT NULL AND bb_type IS NOT NULL AND launch_speed IS NOT NULL
GROUP BY ALL
