-- uses: pitches_clean
SELECT * REPLACE (
  CASE WHEN pitch_type IN ('', 'TBD') THEN NULL ELSE pitch_type END AS pitch_type,
  CASE WHEN game_date IN ('', 'TBD') THEN NULL ELSE game_date END AS game_date,
  CASE WHEN player_name IN ('', 'TBD') THEN NULL ELSE player_name END AS player_name,
  CASE WHEN events IN ('', 'TBD') THEN NULL ELSE events END AS events,
  CASE WHEN description IN ('', 'TBD') THEN NULL ELSE description END AS description,
  CASE WHEN des IN ('', 'TBD') THEN NULL ELSE des END AS des,
  CASE WHEN stand IN ('', 'TBD') THEN NULL ELSE stand END AS stand,
  CASE WHEN p_throws IN ('', 'TBD') THEN NULL ELSE p_throws END AS p_throws,
  CASE WHEN home_team IN ('', 'TBD') THEN NULL ELSE home_team END AS home_team,
  CASE WHEN away_team IN ('', 'TBD') THEN NULL ELSE away_team END AS away_team,
  CASE WHEN inning_topbot IN ('', 'TBD') THEN NULL ELSE inning_topbot END AS inning_topbot,
  CASE WHEN game_type IN ('', 'TBD') THEN NULL ELSE game_type END AS game_type,
  CASE WHEN bb_type IN ('', 'TBD') THEN NULL ELSE bb_type END AS bb_type)
FROM pitches_clean
