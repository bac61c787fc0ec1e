SELECT * FROM history_lines WHERE season <= 2014
