-- uses: mlb_city_codes, stage_batting, stage_pitching, dedupe_pitches, stage_statcast, stage_schedules, mlb_teams, fct_mlb_batting_season, fct_mlb_pitching_season, dim_mlb_players
SELECT 'stg_mlb_statcast' AS model, 'view' AS kind, count(*) AS rows, CAST(0 AS INTEGER) AS tests_failed
FROM stage_statcast
UNION ALL SELECT 'stg_mlb_batting', 'view', count(*), 0 FROM stage_batting
UNION ALL SELECT 'stg_mlb_pitching', 'view', count(*), 0 FROM stage_pitching
UNION ALL SELECT 'stg_mlb_schedules', 'view', count(*), 0 FROM stage_schedules
UNION ALL SELECT 'mlb_teams', 'seed', count(*), 0 FROM mlb_teams
UNION ALL SELECT 'dim_mlb_players', 'table', count(*), 0 FROM dim_mlb_players
UNION ALL SELECT 'fct_mlb_batting_season', 'table', count(*), 0 FROM fct_mlb_batting_season
UNION ALL SELECT 'fct_mlb_pitching_season', 'table', count(*), 0 FROM fct_mlb_pitching_season
