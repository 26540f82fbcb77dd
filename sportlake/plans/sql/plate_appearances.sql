-- uses: dedupe_pitches
SELECT game_pk, at_bat_number,
       arg_max(batter, pitch_number) AS batter, arg_max(pitcher, pitch_number) AS pitcher,
       arg_max(inning, pitch_number) AS inning, arg_max(inning_topbot, pitch_number) AS inning_topbot,
       count(*) AS pitches,
       max_by(events, pitch_number) AS result
FROM dedupe_pitches
GROUP BY game_pk, at_bat_number
