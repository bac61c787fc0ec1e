SELECT ${core_fact} FROM normalize_pitches
