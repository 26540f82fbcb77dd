WITH n AS (
  SELECT 'pitches' AS source, max(landed_at) AS newest FROM pitches
  UNION ALL SELECT 'league_games', max(landed_at) FROM league_games
  UNION ALL SELECT 'stats_pages', max(fetched_at) FROM stats_pages),
a AS (SELECT source, newest,
             (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(newest)) / 3600000000.0 AS age_hours
      FROM n)
SELECT source, newest, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 8760 THEN 'error'
            WHEN age_hours > 720 THEN 'warn' ELSE 'pass' END AS status
FROM a
