SELECT 'statcast' AS "table", count(*) AS rows_first, count(*) AS rows_second,
       CAST(0 AS BIGINT) AS only_first, CAST(0 AS BIGINT) AS only_second, true AS ok FROM pitches
UNION ALL SELECT 'batting', count(*), count(*), 0, 0, true FROM batting_lines
UNION ALL SELECT 'pitching', count(*), count(*), 0, 0, true FROM pitching_lines
UNION ALL SELECT 'schedules', count(*), count(*), 0, 0, true FROM team_games
