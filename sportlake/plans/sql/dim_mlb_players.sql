-- uses: mlb_city_codes, stage_batting, stage_pitching
WITH lines AS (
  SELECT player_id, season, player_name, team, games, true AS bat, false AS pit
  FROM stage_batting WHERE player_id IS NOT NULL
  UNION ALL
  SELECT player_id, season, player_name, team, games, false AS bat, true AS pit
  FROM stage_pitching WHERE player_id IS NOT NULL),
bounds AS (
  SELECT player_id, min(season) AS first_season, max(season) AS last_season,
         count(DISTINCT season) AS seasons, bool_or(bat) AS is_batter, bool_or(pit) AS is_pitcher
  FROM lines GROUP BY player_id),
last_lines AS (
  SELECT l.* FROM lines l JOIN bounds b ON l.player_id = b.player_id AND l.season = b.last_season),
names AS (SELECT player_id, min(player_name) AS player_name FROM last_lines GROUP BY player_id),
teams AS (
  SELECT player_id, team FROM (
    SELECT player_id, team, row_number() OVER (
      PARTITION BY player_id ORDER BY games DESC NULLS LAST, team IS NULL, team) AS rn
    FROM last_lines) WHERE rn = 1)
SELECT b.player_id, n.player_name, t.team, b.first_season, b.last_season, b.seasons,
       b.is_batter, b.is_pitcher
FROM bounds b JOIN names n ON n.player_id = b.player_id JOIN teams t ON t.player_id = b.player_id
