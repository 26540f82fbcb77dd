-- uses: pitches_clean
SELECT * EXCLUDE (gd), '2024-01-01T00:00:00' AS ingested_at, 'pybaseball.statcast' AS source,
       CAST(year(gd) AS INTEGER) AS season
FROM (SELECT *, CAST(CASE WHEN regexp_full_match(trim(game_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(game_date), '%Y-%m-%d') END AS DATE) AS gd FROM pitches_clean)
WHERE gd IS NOT NULL
