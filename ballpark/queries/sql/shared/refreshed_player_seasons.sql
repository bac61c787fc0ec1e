SELECT *, ${rates}, 'statcast' AS source_system
FROM (
    SELECT batter, season, if(batter IS NULL, 0, ${turns_at_bat}) AS plate_appearances, ${outcome_counts}
    FROM refreshed_pitches GROUP BY batter, season
)
