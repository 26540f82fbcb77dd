SELECT * FROM batting_lines WHERE season = (SELECT max(season) FROM batting_lines)
