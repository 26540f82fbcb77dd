-- uses: stage_player_games, stage_rosters
WITH w AS (
  SELECT player_id, season, week, count(DISTINCT game_id) AS games, min(team) AS team,
         CAST(sum(passing_yards) AS BIGINT) AS passing_yards,
         CAST(sum(rushing_yards) AS BIGINT) AS rushing_yards,
         CAST(sum(receiving_yards) AS BIGINT) AS receiving_yards,
         CAST(sum(touchdowns) AS BIGINT) AS touchdowns, sum(fantasy_points) AS fantasy_points
  FROM stage_player_games WHERE sport = 'nfl' AND week IS NOT NULL
  GROUP BY player_id, season, week),
r AS (
  SELECT w.player_id, w.season, w.week, s.full_name, s.position, s.status,
         row_number() OVER (PARTITION BY w.player_id, w.season, w.week
                            ORDER BY s.week DESC, s.team ASC) AS rn
  FROM w JOIN stage_rosters s
    ON s.player_id = w.player_id AND s.season = w.season AND s.week <= w.week)
SELECT w.*, r.full_name, r.position, r.status
FROM w LEFT JOIN r ON r.player_id = w.player_id AND r.season = w.season AND r.week = w.week AND r.rn = 1
