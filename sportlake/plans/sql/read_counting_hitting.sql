-- uses: stats_splits, current_stats_splits
SELECT TRY_CAST(s->'$.player'->>'$.id' AS BIGINT) AS player_id,
       TRY_CAST(s->>'$.season' AS INTEGER) AS season,
       s->'$.player'->>'$.fullName' AS player_name,
       s->'$.team'->>'$.abbreviation' AS team,
       TRY_CAST(trim(s->'$.stat'->>'$.gamesPlayed') AS BIGINT) AS games,
       TRY_CAST(trim(s->'$.stat'->>'$.atBats') AS BIGINT) AS at_bats,
       TRY_CAST(trim(s->'$.stat'->>'$.hits') AS BIGINT) AS hits,
       TRY_CAST(trim(s->'$.stat'->>'$.doubles') AS BIGINT) AS doubles,
       TRY_CAST(trim(s->'$.stat'->>'$.triples') AS BIGINT) AS triples,
       TRY_CAST(trim(s->'$.stat'->>'$.homeRuns') AS BIGINT) AS home_runs,
       TRY_CAST(trim(s->'$.stat'->>'$.rbi') AS BIGINT) AS rbi,
       TRY_CAST(trim(s->'$.stat'->>'$.baseOnBalls') AS BIGINT) AS walks,
       TRY_CAST(trim(s->'$.stat'->>'$.strikeOuts') AS BIGINT) AS strikeouts,
       TRY_CAST(trim(s->'$.stat'->>'$.avg') AS DOUBLE) AS avg,
       TRY_CAST(trim(s->'$.stat'->>'$.obp') AS DOUBLE) AS obp,
       TRY_CAST(trim(s->'$.stat'->>'$.slg') AS DOUBLE) AS slg,
       fetched_at
FROM current_stats_splits WHERE stat_group = 'hitting'
