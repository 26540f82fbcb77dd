-- Every landed pitch row as bronze: season from game_date, null when unreadable.
-- uses: pitches_clean
SELECT *, '2024-01-01T00:00:00' AS ingested_at, 'pybaseball.statcast' AS source,
       CAST(year(CAST(CASE WHEN regexp_full_match(trim(game_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(game_date), '%Y-%m-%d') END AS DATE)) AS INTEGER) AS season
FROM pitches_clean
