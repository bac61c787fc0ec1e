SELECT playerid, season, stint, team, ${rates} FROM hist_batting_lines
