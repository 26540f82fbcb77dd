SELECT * EXCLUDE (season), '2024-01-01T00:00:00' AS ingested_at,
       'pybaseball.schedule_and_record' AS source, season
FROM team_games
WHERE season = (SELECT max(season) FROM team_games)
  AND team IN (SELECT abbreviation FROM franchises WHERE sport = 'mlb')
