-- uses: stage_league_games, fct_nfl_team_season
WITH g AS (SELECT * FROM stage_league_games
           WHERE sport = 'nfl' AND home_score IS NOT NULL AND away_score IS NOT NULL
             AND home_score <> away_score),
f AS (SELECT team, season + 1 AS season, wins / games AS win_pct, points_for / games AS pf,
             points_against / games AS pa FROM fct_nfl_team_season)
SELECT g.game_id, g.season, g.home_team, g.away_team,
       h.win_pct AS home_prev_win_pct, h.pf AS home_prev_points_for, h.pa AS home_prev_points_against,
       a.win_pct AS away_prev_win_pct, a.pf AS away_prev_points_for, a.pa AS away_prev_points_against,
       CASE WHEN g.home_score > g.away_score THEN 1 ELSE 0 END AS home_win
FROM g LEFT JOIN f h ON h.team = g.home_team AND h.season = g.season
LEFT JOIN f a ON a.team = g.away_team AND a.season = g.season
