SELECT * FROM team_games
WHERE season = (SELECT max(season) FROM team_games)
  AND team IN (SELECT abbreviation FROM franchises WHERE sport = 'mlb')
