-- uses: mlb_city_codes, stage_batting
SELECT player_id, season, count(DISTINCT team_city) AS teams,
       CAST(sum(games) AS BIGINT) AS games, CAST(sum(pa) AS BIGINT) AS pa,
       CAST(sum(ab) AS BIGINT) AS ab, CAST(sum(hits) AS BIGINT) AS hits,
       CAST(sum(doubles) AS BIGINT) AS doubles, CAST(sum(triples) AS BIGINT) AS triples,
       CAST(sum(home_runs) AS BIGINT) AS home_runs, CAST(sum(rbi) AS BIGINT) AS rbi,
       CAST(sum(walks) AS BIGINT) AS walks, CAST(sum(strikeouts) AS BIGINT) AS strikeouts,
       CAST(sum(hit_by_pitch) AS BIGINT) AS hit_by_pitch, CAST(sum(sac_flies) AS BIGINT) AS sac_flies,
       CASE WHEN sum(ab) <> 0 THEN sum(hits) / sum(ab) END AS avg,
       CASE WHEN sum(ab) + sum(walks) + sum(hit_by_pitch) + sum(sac_flies) <> 0
            THEN (sum(hits) + sum(walks) + sum(hit_by_pitch))
                 / (sum(ab) + sum(walks) + sum(hit_by_pitch) + sum(sac_flies)) END AS obp,
       CASE WHEN sum(ab) <> 0
            THEN (sum(hits) + sum(doubles) + 2 * sum(triples) + 3 * sum(home_runs)) / sum(ab) END AS slg
FROM stage_batting WHERE player_id IS NOT NULL
GROUP BY player_id, season
