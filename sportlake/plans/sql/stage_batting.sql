-- uses: mlb_city_codes
SELECT b.mlbID AS player_id, trim(b.Name) AS player_name, CAST(b.season AS INTEGER) AS season,
       trim(b.Tm) AS team_city, c.team, regexp_replace(b.Lev, '^Maj-', '') AS league,
       b.Age AS age, b.G AS games, b.PA AS pa, b.AB AS ab, b.R AS runs, b.H AS hits,
       b.X2B AS doubles, b.X3B AS triples, b.HR AS home_runs, b.RBI AS rbi, b.BB AS walks,
       b.IBB AS intentional_walks, b.SO AS strikeouts, b.HBP AS hit_by_pitch, b.SH AS sac_hits,
       b.SF AS sac_flies, b.GDP AS gidp, b.SB AS stolen_bases, b.CS AS caught_stealing
FROM (SELECT DISTINCT * FROM batting_lines) b
LEFT JOIN mlb_city_codes c ON c.city = trim(b.Tm)
