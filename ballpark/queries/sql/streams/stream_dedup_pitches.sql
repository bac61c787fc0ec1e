SELECT DISTINCT * FROM normalize_pitches
