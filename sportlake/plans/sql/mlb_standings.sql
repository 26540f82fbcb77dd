-- uses: stage_schedules, mlb_teams
WITH rec AS (
  SELECT s.season, s.team, t.league, t.division,
         count(*) FILTER (WHERE result = 'W') AS wins,
         count(*) FILTER (WHERE result = 'L') AS losses,
         count(*) FILTER (WHERE result = 'T') AS ties
  FROM stage_schedules s JOIN mlb_teams t ON t.team = s.team
  WHERE s.result IS NOT NULL
  GROUP BY 1, 2, 3, 4),
pct AS (
  SELECT *, CASE WHEN wins + losses <> 0 THEN wins / (wins + losses) END AS win_pct FROM rec),
lead AS (
  SELECT season, league, division, wins AS lw, losses AS ll FROM (
    SELECT *, row_number() OVER (PARTITION BY season, league, division
                                 ORDER BY win_pct DESC NULLS LAST, wins DESC, losses ASC) AS rn FROM pct)
  WHERE rn = 1)
SELECT p.season, p.team, p.league, p.division, p.wins, p.losses, p.ties, p.win_pct,
       ((l.lw - p.wins) + (p.losses - l.ll)) / 2.0 AS games_behind,
       CAST(rank() OVER (PARTITION BY p.season, p.league, p.division
                         ORDER BY p.win_pct DESC NULLS LAST) AS INTEGER) AS division_rank
FROM pct p JOIN lead l ON l.season = p.season AND l.league = p.league AND l.division = p.division
