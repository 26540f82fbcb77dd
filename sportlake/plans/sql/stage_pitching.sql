-- uses: mlb_city_codes
SELECT b.mlbID AS player_id, trim(b.Name) AS player_name, CAST(b.season AS INTEGER) AS season,
       trim(b.Tm) AS team_city, c.team, regexp_replace(b.Lev, '^Maj-', '') AS league,
       b.Age AS age, b.G AS games, b.GS AS games_started, b.W AS wins, b.L AS losses,
       b.SV AS saves,
       CAST(3 * floor(b.ip_clean) + round((b.ip_clean - floor(b.ip_clean)) * 10) AS BIGINT) AS outs,
       b.H AS hits_allowed, b.R AS runs_allowed, b.ER AS earned_runs, b.BB AS walks,
       b.SO AS strikeouts, b.HR AS home_runs_allowed, b.HBP AS hit_batters, b.BF AS batters_faced
FROM (SELECT *, CASE WHEN isnan(IP) THEN NULL ELSE IP END AS ip_clean
      FROM (SELECT DISTINCT * FROM pitching_lines)) b
LEFT JOIN mlb_city_codes c ON c.city = trim(b.Tm)
