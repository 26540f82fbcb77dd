-- uses: stage_schedules, stage_league_games
SELECT game_date, 'mlb' AS sport, team AS home_team, opponent AS away_team,
       CASE result WHEN 'W' THEN 'home_win' WHEN 'L' THEN 'away_win' WHEN 'T' THEN 'tie' END AS result
FROM stage_schedules WHERE is_home
UNION ALL
SELECT game_date, sport, home_team, away_team, result FROM stage_league_games
