-- uses: dedupe_pitches, pitch_outcomes
SELECT batter, pitcher, count(*) AS pitches, CAST(sum(f_pa) AS BIGINT) AS pa,
       CAST(sum(f_ab) AS BIGINT) AS ab, CAST(sum(f_hits) AS BIGINT) AS hits,
       CAST(sum(f_hr) AS BIGINT) AS home_runs, CAST(sum(f_so) AS BIGINT) AS strikeouts,
       CAST(sum(f_bb) AS BIGINT) AS walks
FROM pitch_outcomes
GROUP BY batter, pitcher
