-- uses: stage_league_games
WITH g AS (SELECT * FROM stage_league_games
           WHERE sport = 'nfl' AND home_score IS NOT NULL AND away_score IS NOT NULL),
sides AS (
  SELECT home_team AS team, season, home_score AS pf, away_score AS pa FROM g
  UNION ALL
  SELECT away_team AS team, season, away_score AS pf, home_score AS pa FROM g)
SELECT team, season, count(*) AS games,
       count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
       count(*) FILTER (WHERE pf = pa) AS ties,
       CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against
FROM sides GROUP BY team, season
