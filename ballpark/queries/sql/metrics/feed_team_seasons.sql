SELECT *, ${rates}, 'statcast' AS source_system
FROM (
    SELECT batting_team AS team, season, if(batting_team IS NULL, 0, ${turns_at_bat}) AS plate_appearances,
        ${outcome_counts}
    FROM normalize_pitches GROUP BY batting_team, season
)
