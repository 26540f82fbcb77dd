-- uses: ingest_batting_seasons
SELECT * FROM ingest_batting_seasons
