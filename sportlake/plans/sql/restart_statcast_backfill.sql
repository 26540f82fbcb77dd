-- uses: pitches_clean, ingest_statcast
SELECT * FROM ingest_statcast
