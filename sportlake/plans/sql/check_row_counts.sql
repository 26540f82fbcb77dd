SELECT 'statcast' AS "table", true AS present, count(*) AS rows, count(*) > 0 AS ok FROM pitches
UNION ALL SELECT 'batting', true, count(*), count(*) > 0 FROM batting_lines
UNION ALL SELECT 'pitching', true, count(*), count(*) > 0 FROM pitching_lines
UNION ALL SELECT 'schedules', true, count(*), count(*) > 0 FROM team_games
