-- uses: mlb_city_codes, stage_pitching
WITH a AS (
  SELECT player_id, season, count(DISTINCT team_city) AS teams,
         CAST(sum(games) AS BIGINT) AS games, CAST(sum(games_started) AS BIGINT) AS games_started,
         CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(losses) AS BIGINT) AS losses,
         CAST(sum(saves) AS BIGINT) AS saves,
         CAST(CASE WHEN count(*) = count(outs) THEN sum(outs) END AS BIGINT) AS outs,
         CAST(sum(strikeouts) AS BIGINT) AS strikeouts, CAST(sum(walks) AS BIGINT) AS walks,
         CAST(sum(earned_runs) AS BIGINT) AS earned_runs,
         CAST(sum(hits_allowed) AS BIGINT) AS hits_allowed,
         CAST(sum(batters_faced) AS BIGINT) AS batters_faced
  FROM stage_pitching WHERE player_id IS NOT NULL
  GROUP BY player_id, season)
SELECT *,
       CASE WHEN outs <> 0 THEN 27 * earned_runs / outs END AS era,
       CASE WHEN outs <> 0 THEN 3 * (walks + hits_allowed) / outs END AS whip,
       CASE WHEN outs <> 0 THEN 27 * strikeouts / outs END AS k_per_9
FROM a
