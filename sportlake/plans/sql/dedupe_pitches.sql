SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY landed_at DESC) AS rn
  FROM pitches)
WHERE rn = 1
