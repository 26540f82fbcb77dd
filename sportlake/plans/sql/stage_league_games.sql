SELECT game_id, sport, season, game_type, week,
       CAST(CASE WHEN regexp_full_match(trim(gameday), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(trim(gameday), '%Y-%m-%d') END AS DATE) AS game_date,
       gametime, home_team, away_team, home_score, away_score, overtime, location,
       CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL
            WHEN home_score > away_score THEN 'home_win'
            WHEN home_score < away_score THEN 'away_win' ELSE 'tie' END AS result,
       landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC) AS rn
      FROM league_games)
WHERE rn = 1
