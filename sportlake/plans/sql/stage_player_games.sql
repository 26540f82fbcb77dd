SELECT game_id, sport, season, week, player_id, trim(player_name) AS player_name, team, position,
       CASE WHEN isnan(minutes) THEN NULL ELSE minutes END AS minutes, points, rebounds, assists,
       goals, shots, passing_yards, rushing_yards, receiving_yards, touchdowns,
       CASE WHEN isnan(fantasy_points) THEN NULL ELSE fantasy_points END AS fantasy_points
FROM (SELECT DISTINCT * FROM player_games)
