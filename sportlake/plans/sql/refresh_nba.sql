WITH s AS (SELECT max(season) AS s FROM league_games WHERE sport = 'nba')
SELECT 'game_logs' AS "table", count(*) AS rows FROM player_games
WHERE sport = 'nba' AND season = (SELECT s FROM s)
UNION ALL SELECT 'schedules', count(*) FROM league_games
WHERE sport = 'nba' AND season = (SELECT s FROM s)
