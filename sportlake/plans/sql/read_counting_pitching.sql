-- uses: stats_splits, current_stats_splits
WITH p AS (SELECT *, trim(s->'$.stat'->>'$.inningsPitched') AS ip
           FROM current_stats_splits WHERE stat_group = 'pitching')
SELECT TRY_CAST(s->'$.player'->>'$.id' AS BIGINT) AS player_id,
       TRY_CAST(s->>'$.season' AS INTEGER) AS season,
       s->'$.player'->>'$.fullName' AS player_name,
       s->'$.team'->>'$.abbreviation' AS team,
       TRY_CAST(trim(s->'$.stat'->>'$.gamesPlayed') AS BIGINT) AS games,
       TRY_CAST(trim(s->'$.stat'->>'$.wins') AS BIGINT) AS wins,
       TRY_CAST(trim(s->'$.stat'->>'$.losses') AS BIGINT) AS losses,
       TRY_CAST(trim(s->'$.stat'->>'$.strikeOuts') AS BIGINT) AS strikeouts,
       TRY_CAST(trim(s->'$.stat'->>'$.earnedRuns') AS BIGINT) AS earned_runs,
       CASE WHEN regexp_full_match(ip, '[0-9]+(\.[0-9])?')
            THEN 3 * CAST(split_part(ip, '.', 1) AS BIGINT)
                 + coalesce(TRY_CAST(nullif(split_part(ip, '.', 2), '') AS BIGINT), 0) END AS outs,
       TRY_CAST(trim(s->'$.stat'->>'$.era') AS DOUBLE) AS era,
       fetched_at
FROM p
