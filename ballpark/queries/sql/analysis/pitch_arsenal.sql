SELECT pitcher, season, pitch_type, count(*) AS pitches,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher, season) AS usage_share,
    avg(release_speed) AS avg_speed, avg(release_spin_rate) AS avg_spin, avg(pfx_x) AS avg_pfx_x,
    avg(pfx_z) AS avg_pfx_z,
    max(release_speed) AS max_speed
FROM normalize_pitches WHERE pitcher IS NOT NULL AND pitch_type IS NOT NULL
GROUP BY pitcher, season, pitch_type
