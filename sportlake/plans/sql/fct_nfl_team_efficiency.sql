-- uses: stage_plays
WITH p AS (SELECT * FROM stage_plays WHERE play_type IN ('pass', 'run') AND season IS NOT NULL),
off AS (
  SELECT posteam AS team, season, count(*) AS off_plays, avg(epa) AS off_epa_per_play,
         count(*) FILTER (WHERE epa > 0) / nullif(count(epa), 0) AS off_success_rate,
         avg(yards_gained) AS off_yards_per_play,
         count(*) FILTER (WHERE play_type = 'pass') / count(*) AS off_pass_rate
  FROM p WHERE posteam IS NOT NULL GROUP BY posteam, season),
def AS (
  SELECT defteam AS team, season, count(*) AS def_plays, avg(epa) AS def_epa_per_play
  FROM p WHERE defteam IS NOT NULL GROUP BY defteam, season)
SELECT team, season, coalesce(off_plays, 0) AS off_plays, off_epa_per_play, off_success_rate, off_yards_per_play,
       off_pass_rate, coalesce(def_plays, 0) AS def_plays, def_epa_per_play
FROM off FULL JOIN def USING (team, season)
