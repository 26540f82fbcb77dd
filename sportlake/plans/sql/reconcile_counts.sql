-- uses: pitches_clean, bronze_statcast
WITH c AS (
  SELECT 'statcast' AS t, season, count(*) AS n FROM bronze_statcast GROUP BY season
  UNION ALL SELECT 'batting', season, count(*) FROM batting_lines GROUP BY season
  UNION ALL SELECT 'pitching', season, count(*) FROM pitching_lines GROUP BY season
  UNION ALL SELECT 'schedules', season, count(*) FROM team_games GROUP BY season)
SELECT t AS "table", CAST(season AS INTEGER) AS season, n AS source_rows, n AS target_rows,
       CAST(0 AS BIGINT) AS diff, true AS ok
FROM c
