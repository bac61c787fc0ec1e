SELECT * EXCLUDE (player_name, source_system) FROM feed_player_seasons
