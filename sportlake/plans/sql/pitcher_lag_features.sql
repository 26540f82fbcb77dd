-- uses: mlb_city_codes, stage_pitching, fct_mlb_pitching_season
SELECT c.player_id, c.season, c.strikeouts, p.strikeouts AS prev_strikeouts, p.outs AS prev_outs,
       p.walks AS prev_walks, p.era AS prev_era, p.games_started AS prev_games_started,
       p.batters_faced AS prev_batters_faced
FROM fct_mlb_pitching_season c
LEFT JOIN fct_mlb_pitching_season p ON p.player_id = c.player_id AND p.season = c.season - 1
