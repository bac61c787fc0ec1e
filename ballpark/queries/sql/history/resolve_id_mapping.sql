SELECT * FROM crosswalk_lines WHERE playerid IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY playerid)
