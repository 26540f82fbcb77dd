-- Completed games of the three leagues, once per team side.
-- uses: stage_league_games
WITH g AS (SELECT * FROM stage_league_games WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT sport, home_team AS team, season, overtime, home_score AS pf, away_score AS pa FROM g
UNION ALL
SELECT sport, away_team AS team, season, overtime, away_score AS pf, home_score AS pa FROM g
