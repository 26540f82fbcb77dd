-- uses: dedupe_pitches, pitch_outcomes, pitcher_game_logs
SELECT a.pitcher, a.game_pk, a.game_date, a.pitches,
       CAST((SELECT sum(b.pitches) FROM pitcher_game_logs b WHERE b.pitcher = a.pitcher
             AND b.game_date BETWEEN a.game_date - 6 AND a.game_date) AS BIGINT) AS pitches_7d,
       CAST((SELECT sum(b.pitches) FROM pitcher_game_logs b WHERE b.pitcher = a.pitcher
             AND b.game_date BETWEEN a.game_date - 29 AND a.game_date) AS BIGINT) AS pitches_30d,
       (SELECT count(*) FROM pitcher_game_logs b WHERE b.pitcher = a.pitcher
             AND b.game_date BETWEEN a.game_date - 29 AND a.game_date) AS games_30d
FROM pitcher_game_logs a WHERE a.game_date IS NOT NULL
