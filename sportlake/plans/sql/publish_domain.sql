-- uses: pitches_clean, ingest_statcast, ingest_batting, ingest_pitching, ingest_schedules
SELECT 'statcast' AS "table", count(*) AS rows FROM ingest_statcast
UNION ALL SELECT 'batting', count(*) FROM ingest_batting
UNION ALL SELECT 'pitching', count(*) FROM ingest_pitching
UNION ALL SELECT 'schedules', count(*) FROM ingest_schedules
