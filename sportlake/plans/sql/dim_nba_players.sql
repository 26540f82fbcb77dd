-- uses: stage_player_games, stage_league_games
WITH g AS (SELECT * FROM stage_player_games WHERE sport = 'nba'),
dated AS (SELECT g.*, l.game_date FROM g LEFT JOIN stage_league_games l ON l.game_id = g.game_id),
base AS (
  SELECT player_id, min(season) AS first_season, max(season) AS last_season,
         count(DISTINCT game_id) AS games
  FROM g GROUP BY player_id),
latest AS (
  SELECT player_id, team FROM (
    SELECT player_id, team, row_number() OVER (
      PARTITION BY player_id ORDER BY game_date IS NOT NULL DESC, game_date DESC, game_id DESC) AS rn
    FROM dated) WHERE rn = 1),
names AS (
  SELECT player_id, player_name FROM (
    SELECT player_id, player_name, row_number() OVER (
      PARTITION BY player_id ORDER BY count(*) DESC, player_name ASC) AS rn
    FROM g WHERE player_name IS NOT NULL GROUP BY player_id, player_name) WHERE rn = 1),
positions AS (
  SELECT player_id, position FROM (
    SELECT player_id, position, row_number() OVER (
      PARTITION BY player_id ORDER BY count(*) DESC, position ASC) AS rn
    FROM g WHERE position IS NOT NULL GROUP BY player_id, position) WHERE rn = 1)
SELECT b.player_id, n.player_name, p.position, t.team, b.first_season, b.last_season, b.games
FROM base b LEFT JOIN names n ON n.player_id = b.player_id
LEFT JOIN positions p ON p.player_id = b.player_id
JOIN latest t ON t.player_id = b.player_id
