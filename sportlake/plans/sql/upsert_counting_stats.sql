-- uses: stats_splits
WITH rows AS (
  SELECT TRY_CAST(s->'$.player'->>'$.id' AS BIGINT) AS player_id,
         TRY_CAST(s->>'$.season' AS INTEGER) AS season,
         s->'$.team'->>'$.abbreviation' AS team,
         TRY_CAST(trim(s->'$.stat'->>'$.gamesPlayed') AS BIGINT) AS games,
         TRY_CAST(trim(s->'$.stat'->>'$.atBats') AS BIGINT) AS at_bats,
         TRY_CAST(trim(s->'$.stat'->>'$.hits') AS BIGINT) AS hits,
         TRY_CAST(trim(s->'$.stat'->>'$.homeRuns') AS BIGINT) AS home_runs,
         TRY_CAST(trim(s->'$.stat'->>'$.avg') AS DOUBLE) AS avg,
         fetched_at, page_id, split_pos
  FROM stats_splits WHERE stat_group = 'hitting')
SELECT player_id, season, team, games, at_bats, hits, home_runs, avg, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id, season, team
                               ORDER BY fetched_at DESC, page_id DESC, split_pos DESC) AS rn FROM rows)
WHERE rn = 1
