SELECT s.batter::VARCHAR AS batter, d.player_name, s.* EXCLUDE (batter), ${rates}, 'statcast' AS source_system
FROM (
    SELECT batter, season, if(batter IS NULL, 0, ${turns_at_bat}) AS plate_appearances, ${outcome_counts}
    FROM normalize_pitches GROUP BY batter, season
) s
JOIN player_dimension d ON d.batter IS NOT DISTINCT FROM s.batter
