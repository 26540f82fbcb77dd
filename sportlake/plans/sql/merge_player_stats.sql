-- uses: read_expected_stats, stats_splits, current_stats_splits, read_counting_hitting
WITH c AS (
  SELECT player_id, season, CAST(sum(at_bats) AS BIGINT) AS at_bats, CAST(sum(hits) AS BIGINT) AS hits,
         CAST(sum(home_runs) AS BIGINT) AS home_runs, CAST(sum(rbi) AS BIGINT) AS rbi,
         CAST(sum(walks) AS BIGINT) AS walks, CAST(sum(strikeouts) AS BIGINT) AS strikeouts
  FROM read_counting_hitting GROUP BY player_id, season)
SELECT e.player_id, e.season, e.player_name, e.ba, e.est_ba, e.slg, e.est_slg, e.est_woba,
       c.at_bats, c.hits, c.home_runs, c.rbi, c.walks, c.strikeouts,
       c.player_id IS NOT NULL AS matched
FROM read_expected_stats e
LEFT JOIN c ON c.player_id = e.player_id AND c.season = e.season
