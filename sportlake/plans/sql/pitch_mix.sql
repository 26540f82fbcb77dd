-- uses: dedupe_pitches, pitch_outcomes
SELECT pitcher, season, pitch_type, count(*) AS pitches,
       count(*) / sum(count(*)) OVER (PARTITION BY pitcher, season) AS share,
       avg(speed) AS avg_speed, max(speed) AS max_speed
FROM pitch_outcomes
WHERE season IS NOT NULL AND pitch_type IS NOT NULL
GROUP BY pitcher, season, pitch_type
