WITH r AS (
  SELECT *, CASE
      WHEN NOT coalesce(regexp_full_match(trim(game_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
        OR try_strptime(trim(game_date), '%Y-%m-%d') IS NULL THEN 'bad_game_date'
      WHEN isnan(release_speed) OR release_speed < 30 OR release_speed > 110 THEN 'bad_release_speed'
    END AS reason
  FROM pitches),
copies AS (SELECT * EXCLUDE (reason), count(*) AS n FROM r WHERE reason IS NULL GROUP BY ALL)
SELECT * FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (n, i), 'duplicate' AS reason FROM copies, range(n - 1) AS t(i)
