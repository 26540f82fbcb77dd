-- uses: stage_league_games, team_sides
SELECT team, season, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
       count(*) FILTER (WHERE pf < pa) AS losses, CAST(sum(pf) AS BIGINT) AS points_for,
       CAST(sum(pa) AS BIGINT) AS points_against
FROM team_sides WHERE sport = 'nba' GROUP BY team, season
