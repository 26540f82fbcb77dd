-- uses: mlb_city_codes, stage_batting, stage_pitching, fct_mlb_pitching_season, dim_mlb_players
SELECT q.season, CAST(q.rnk AS INTEGER) AS rank, q.player_id, d.player_name, q.era, q.outs, q.strikeouts
FROM (SELECT f.*, rank() OVER (PARTITION BY season ORDER BY era ASC) AS rnk
      FROM fct_mlb_pitching_season f WHERE outs >= 486 AND era IS NOT NULL) q
LEFT JOIN dim_mlb_players d ON d.player_id = q.player_id
WHERE q.rnk <= 10
