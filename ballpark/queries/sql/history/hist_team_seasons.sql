SELECT * FROM history_team_seasons WHERE season <= 2014
