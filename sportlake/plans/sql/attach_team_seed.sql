-- uses: stage_schedules, mlb_teams
SELECT s.season, s.team, s.game_date, s.game_number, s.opponent, t.name AS team_name, t.league,
       t.division, o.name AS opponent_name
FROM stage_schedules s
LEFT JOIN mlb_teams t ON t.team = s.team
LEFT JOIN mlb_teams o ON o.team = s.opponent
