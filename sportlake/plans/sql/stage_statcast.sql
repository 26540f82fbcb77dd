-- uses: dedupe_pitches
WITH p AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(trim(game_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(trim(game_date), '%Y-%m-%d') END AS DATE) AS gd
  FROM dedupe_pitches)
SELECT game_pk, at_bat_number, pitch_number, gd AS game_date, CAST(year(gd) AS INTEGER) AS season,
       game_type, home_team, away_team, inning, inning_topbot AS inning_half, batter AS batter_id,
       player_name AS batter_name, stand AS batter_side, pitcher AS pitcher_id,
       p_throws AS pitcher_hand, balls, strikes, outs_when_up AS outs, pitch_type,
       CASE WHEN isnan(release_speed) THEN NULL ELSE release_speed END AS release_speed_mph,
       CASE WHEN isnan(release_spin_rate) THEN NULL ELSE release_spin_rate END AS spin_rate_rpm,
       CASE WHEN isnan(plate_x) THEN NULL ELSE plate_x END AS plate_x,
       CASE WHEN isnan(plate_z) THEN NULL ELSE plate_z END AS plate_z,
       zone, description AS pitch_result, events AS pa_result, des AS pa_text,
       CASE WHEN isnan(launch_speed) THEN NULL ELSE launch_speed END AS launch_speed_mph,
       CASE WHEN isnan(launch_angle) THEN NULL ELSE launch_angle END AS launch_angle_deg,
       CASE WHEN isnan(estimated_ba_using_speedangle) THEN NULL
            ELSE estimated_ba_using_speedangle END AS expected_ba,
       bb_type AS batted_ball_type, home_score, away_score, landed_at
FROM p
