-- uses: mlb_city_codes, stage_batting, stage_pitching, dim_mlb_players, dedupe_pitches
SELECT p.game_pk, p.at_bat_number, p.pitch_number, p.pitcher, dp.player_name AS pitcher_name,
       p.batter, db.player_name AS batter_name, p.home_team, fh.name AS home_team_name,
       p.away_team, fa.name AS away_team_name, p.pitch_type,
       CASE WHEN isnan(p.release_speed) THEN NULL ELSE p.release_speed END AS release_speed
FROM dedupe_pitches p
LEFT JOIN dim_mlb_players dp ON dp.player_id = p.pitcher
LEFT JOIN dim_mlb_players db ON db.player_id = p.batter
LEFT JOIN franchises fh ON fh.abbreviation = p.home_team
LEFT JOIN franchises fa ON fa.abbreviation = p.away_team
