SELECT * FROM normalize_pitches
