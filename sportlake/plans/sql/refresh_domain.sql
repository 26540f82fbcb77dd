WITH s AS (
  SELECT max(season) AS s FROM batting_lines
  WHERE season IN (SELECT season FROM pitching_lines) AND season IN (SELECT season FROM team_games)
    AND season IN (SELECT year(CAST(CASE WHEN regexp_full_match(trim(game_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(game_date), '%Y-%m-%d') END AS DATE)) FROM pitches)),
counts AS (
  SELECT 'statcast' AS "table", 1 AS ord, count(*) AS n FROM pitches
  WHERE year(CAST(CASE WHEN regexp_full_match(trim(game_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(game_date), '%Y-%m-%d') END AS DATE)) = (SELECT s FROM s)
  UNION ALL SELECT 'batting', 2, count(*) FROM batting_lines WHERE season = (SELECT s FROM s)
  UNION ALL SELECT 'pitching', 3, count(*) FROM pitching_lines WHERE season = (SELECT s FROM s)
  UNION ALL SELECT 'schedules', 4, count(*) FROM team_games
  WHERE season = (SELECT s FROM s) AND team IN (SELECT abbreviation FROM franchises WHERE sport = 'mlb'))
SELECT "table", CASE WHEN n > 0 THEN 'written' ELSE 'skipped' END AS status, n AS rows FROM counts
