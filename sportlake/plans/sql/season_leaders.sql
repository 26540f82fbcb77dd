-- uses: mlb_city_codes, stage_batting, stage_pitching, fct_mlb_batting_season, dim_mlb_players
SELECT q.season, CAST(q.rnk AS INTEGER) AS rank, q.player_id, d.player_name, q.avg, q.hits, q.ab, q.pa
FROM (SELECT f.*, rank() OVER (PARTITION BY season ORDER BY avg DESC) AS rnk
      FROM fct_mlb_batting_season f WHERE pa >= 502 AND avg IS NOT NULL) q
LEFT JOIN dim_mlb_players d ON d.player_id = q.player_id
WHERE q.rnk <= 10
