WITH s AS (SELECT max(season) AS s FROM league_games WHERE sport = 'nhl')
SELECT 'game_stats' AS "table", count(*) AS rows FROM player_games
WHERE sport = 'nhl' AND season = (SELECT s FROM s)
UNION ALL SELECT 'schedules', count(*) FROM league_games
WHERE sport = 'nhl' AND season = (SELECT s FROM s)
