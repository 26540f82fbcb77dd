-- uses: ingest_batting
SELECT * FROM ingest_batting
