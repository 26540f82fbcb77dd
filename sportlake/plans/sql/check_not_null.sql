WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE game_pk IS NULL) AS game_pk,
         count(*) FILTER (WHERE game_date IS NULL) AS game_date,
         count(*) FILTER (WHERE batter IS NULL) AS batter,
         count(*) FILTER (WHERE pitcher IS NULL) AS pitcher,
         count(*) FILTER (WHERE pitch_type IS NULL) AS pitch_type,
         count(*) FILTER (WHERE release_speed IS NULL OR isnan(release_speed)) AS release_speed,
         count(*) FILTER (WHERE launch_speed IS NULL OR isnan(launch_speed)) AS launch_speed
  FROM pitches)
SELECT 'game_pk' AS "column", n AS rows, game_pk AS nulls, game_pk = 0 AS ok FROM c
UNION ALL SELECT 'game_date', n, game_date, game_date = 0 FROM c
UNION ALL SELECT 'batter', n, batter, batter = 0 FROM c
UNION ALL SELECT 'pitcher', n, pitcher, pitcher = 0 FROM c
UNION ALL SELECT 'pitch_type', n, pitch_type, pitch_type = 0 FROM c
UNION ALL SELECT 'release_speed', n, release_speed, release_speed = 0 FROM c
UNION ALL SELECT 'launch_speed', n, launch_speed, launch_speed = 0 FROM c
