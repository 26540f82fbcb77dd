-- uses: stage_league_games, team_sides
WITH rec AS (
  SELECT 'nba' AS sport, season, team, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
         count(*) FILTER (WHERE pf < pa) AS losses, CAST(0 AS BIGINT) AS ot_losses,
         CAST(NULL AS BIGINT) AS points
  FROM team_sides WHERE sport = 'nba' GROUP BY season, team
  UNION ALL
  SELECT 'nhl', season, team, count(*), count(*) FILTER (WHERE pf > pa),
         count(*) FILTER (WHERE pf < pa AND NOT coalesce(overtime = 1, false)),
         count(*) FILTER (WHERE pf < pa AND overtime = 1),
         2 * count(*) FILTER (WHERE pf > pa) + count(*) FILTER (WHERE pf < pa AND overtime = 1)
  FROM team_sides WHERE sport = 'nhl' GROUP BY season, team),
j AS (
  SELECT r.*, f.league AS conference, f.division, r.wins / r.games AS win_pct
  FROM rec r JOIN franchises f ON f.abbreviation = r.team AND f.sport = r.sport)
SELECT sport, season, team, conference, division, games, wins, losses, ot_losses, points, win_pct,
       CAST(rank() OVER (PARTITION BY sport, season, conference, division
                         ORDER BY CASE WHEN sport = 'nhl' THEN CAST(points AS DOUBLE) ELSE win_pct END
                         DESC NULLS LAST) AS INTEGER) AS division_rank
FROM j
