-- uses: stage_rosters
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season DESC, week DESC, team ASC) AS rn
    FROM stage_rosters) WHERE rn = 1),
span AS (
  SELECT player_id, min(season) AS first_season, max(season) AS last_season,
         count(DISTINCT season) AS seasons
  FROM stage_rosters GROUP BY player_id)
SELECT c.player_id, c.full_name, c.position, c.team, c.birth_date, s.first_season, s.last_season, s.seasons
FROM cur c JOIN span s ON s.player_id = c.player_id
