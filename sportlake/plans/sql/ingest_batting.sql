SELECT * EXCLUDE (season), '2024-01-01T00:00:00' AS ingested_at,
       'pybaseball.batting_stats_bref' AS source, season
FROM batting_lines WHERE season = (SELECT max(season) FROM batting_lines)
