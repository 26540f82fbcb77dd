-- uses: dedupe_pitches, pitch_outcomes
SELECT batter, season, p_throws AS pitcher_hand, CAST(sum(f_pa) AS BIGINT) AS pa,
       CAST(sum(f_ab) AS BIGINT) AS ab, CAST(sum(f_hits) AS BIGINT) AS hits,
       CAST(sum(f_hr) AS BIGINT) AS home_runs, CAST(sum(f_so) AS BIGINT) AS strikeouts,
       CAST(sum(f_bb) AS BIGINT) AS walks,
       CASE WHEN sum(f_ab) <> 0 THEN sum(f_hits) / sum(f_ab) END AS avg
FROM pitch_outcomes WHERE season IS NOT NULL
GROUP BY batter, season, p_throws
