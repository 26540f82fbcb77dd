SELECT * FROM pitching_lines WHERE season = (SELECT max(season) FROM pitching_lines)
