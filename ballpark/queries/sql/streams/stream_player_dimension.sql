SELECT * FROM player_dimension
