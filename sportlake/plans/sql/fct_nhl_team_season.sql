-- uses: stage_league_games, team_sides
SELECT team, season, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
       count(*) FILTER (WHERE pf < pa AND NOT coalesce(overtime = 1, false)) AS regulation_losses,
       count(*) FILTER (WHERE pf < pa AND overtime = 1) AS ot_losses,
       CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against
FROM team_sides WHERE sport = 'nhl' GROUP BY team, season
