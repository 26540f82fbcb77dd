-- uses: expected_stats_lines, stats_splits, current_stats_splits, read_counting_hitting, read_counting_pitching
WITH latest AS (SELECT * FROM expected_stats_lines WHERE season = (SELECT max(season) FROM leaderboard_csv)),
counted AS (
  SELECT 'batter' AS role, player_id, season, sum(games) AS games, sum(strikeouts) AS strikeouts, sum(at_bats) AS at_bats,
         sum(hits) AS hits, sum(home_runs) AS home_runs, NULL AS wins, NULL AS losses, NULL AS earned_runs, NULL AS outs
  FROM read_counting_hitting GROUP BY player_id, season
  UNION ALL
  SELECT 'pitcher', player_id, season, sum(games), sum(strikeouts), NULL, NULL, NULL, sum(wins), sum(losses),
         sum(earned_runs), sum(outs)
  FROM read_counting_pitching GROUP BY player_id, season)
SELECT CASE e.role WHEN 'batter' THEN 'batting' ELSE 'pitching' END AS "table",
       e.extract_id, e.line_no, e.player_id, e.player_name, e.season, e.ba, e.est_ba, e.slg, e.est_slg, e.woba, e.est_woba,
       c.games, c.strikeouts, c.at_bats, c.hits, c.home_runs, c.wins, c.losses, c.earned_runs, c.outs,
       c.player_id IS NOT NULL AS matched, 'baseball_savant.leaderboard.' || e.role AS source,
       '2024-01-01T00:00:00' AS ingested_at
FROM latest e LEFT JOIN counted c USING (role, player_id, season)
