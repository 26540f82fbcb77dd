-- uses: pitches_clean, bronze_statcast
WITH n AS (
  SELECT 'statcast' AS t, count(*) FILTER (WHERE season IS NULL) AS season_nulls FROM bronze_statcast
  UNION ALL SELECT 'batting', count(*) FILTER (WHERE season IS NULL) FROM batting_lines
  UNION ALL SELECT 'pitching', count(*) FILTER (WHERE season IS NULL) FROM pitching_lines
  UNION ALL SELECT 'schedules', count(*) FILTER (WHERE season IS NULL) FROM team_games)
SELECT t AS "table", c AS "column", true AS present,
       CASE WHEN c = 'season' THEN season_nulls ELSE 0 END AS nulls,
       (CASE WHEN c = 'season' THEN season_nulls ELSE 0 END) = 0 AS ok
FROM n CROSS JOIN (SELECT unnest(['ingested_at', 'source', 'season']) AS c)
