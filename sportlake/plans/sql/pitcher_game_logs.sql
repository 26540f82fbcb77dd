-- uses: dedupe_pitches, pitch_outcomes
WITH games AS (SELECT game_pk, max(gd) AS game_date FROM pitch_outcomes GROUP BY game_pk)
SELECT p.pitcher, p.game_pk, g.game_date, count(*) AS pitches,
       CAST(sum(f_pa) AS BIGINT) AS batters_faced, CAST(sum(f_so) AS BIGINT) AS strikeouts,
       CAST(sum(f_bb) AS BIGINT) AS walks, CAST(sum(f_hits) AS BIGINT) AS hits,
       CAST(sum(f_hr) AS BIGINT) AS home_runs
FROM pitch_outcomes p JOIN games g ON g.game_pk = p.game_pk
GROUP BY p.pitcher, p.game_pk, g.game_date
