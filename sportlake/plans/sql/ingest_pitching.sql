SELECT * EXCLUDE (season) REPLACE (CASE WHEN isnan(IP) THEN NULL ELSE IP END AS IP),
       '2024-01-01T00:00:00' AS ingested_at, 'pybaseball.pitching_stats_bref' AS source, season
FROM pitching_lines WHERE season = (SELECT max(season) FROM pitching_lines)
