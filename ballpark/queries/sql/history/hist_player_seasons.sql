SELECT * FROM history_player_seasons WHERE season <= 2014
