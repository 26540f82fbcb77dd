WITH s AS (SELECT max(season) AS s FROM league_games WHERE sport = 'nfl'),
games AS (SELECT * FROM league_games WHERE sport = 'nfl' AND season = (SELECT s FROM s))
SELECT 'play_by_play' AS "table", count(*) AS rows FROM plays
WHERE game_id IN (SELECT game_id FROM games)
UNION ALL SELECT 'weekly_stats', count(*) FROM player_games
WHERE sport = 'nfl' AND season = (SELECT s FROM s)
UNION ALL SELECT 'rosters', count(*) FROM rosters WHERE season = (SELECT s FROM s)
UNION ALL SELECT 'schedules', count(*) FROM games
