-- uses: stage_player_games
WITH a AS (
  SELECT player_id, season, count(DISTINCT game_id) AS games, sum(minutes) AS minutes,
         CAST(sum(points) AS BIGINT) AS points, CAST(sum(rebounds) AS BIGINT) AS rebounds,
         CAST(sum(assists) AS BIGINT) AS assists
  FROM stage_player_games WHERE sport = 'nba' GROUP BY player_id, season)
SELECT *, points / games AS points_per_game, rebounds / games AS rebounds_per_game,
       assists / games AS assists_per_game, minutes / games AS minutes_per_game
FROM a
