-- uses: stage_player_games
WITH a AS (
  SELECT player_id, season, count(DISTINCT game_id) AS games,
         CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(assists) AS BIGINT) AS assists,
         CAST(sum(shots) AS BIGINT) AS shots, sum(minutes) AS toi_minutes
  FROM stage_player_games WHERE sport = 'nhl' GROUP BY player_id, season)
SELECT player_id, season, games, goals, assists, goals + assists AS points, shots, toi_minutes FROM a
