SELECT game_pk, at_bat_number, pitch_number, count(*) AS occurrences,
       count(DISTINCT landed_at) AS landings
FROM pitches GROUP BY game_pk, at_bat_number, pitch_number HAVING count(*) > 1
