-- uses: stage_plays, stage_player_games, stage_rosters, stage_league_games, dim_nfl_players, fct_nfl_team_season, fct_nfl_player_weekly, dim_nba_players, fct_nba_player_season, dim_nhl_players, fct_nhl_player_season
SELECT 'stg_nfl_play_by_play' AS model, 'view' AS kind, count(*) AS rows,
       CAST(0 AS INTEGER) AS tests_failed FROM stage_plays
UNION ALL SELECT 'stg_nfl_weekly_stats', 'view', count(*), 0 FROM stage_player_games WHERE sport = 'nfl'
UNION ALL SELECT 'stg_nba_game_logs', 'view', count(*), 0 FROM stage_player_games WHERE sport = 'nba'
UNION ALL SELECT 'stg_nhl_game_stats', 'view', count(*), 0 FROM stage_player_games WHERE sport = 'nhl'
UNION ALL SELECT 'stg_nfl_rosters', 'view', count(*), 0 FROM stage_rosters
UNION ALL SELECT 'stg_nfl_schedules', 'view', count(*), 0 FROM stage_league_games WHERE sport = 'nfl'
UNION ALL SELECT 'stg_nba_schedules', 'view', count(*), 0 FROM stage_league_games WHERE sport = 'nba'
UNION ALL SELECT 'stg_nhl_schedules', 'view', count(*), 0 FROM stage_league_games WHERE sport = 'nhl'
UNION ALL SELECT 'dim_nfl_players', 'table', count(*), 0 FROM dim_nfl_players
UNION ALL SELECT 'fct_nfl_team_season', 'table', count(*), 0 FROM fct_nfl_team_season
UNION ALL SELECT 'fct_nfl_player_weekly', 'table', count(*), 0 FROM fct_nfl_player_weekly
UNION ALL SELECT 'dim_nba_players', 'table', count(*), 0 FROM dim_nba_players
UNION ALL SELECT 'fct_nba_player_season', 'table', count(*), 0 FROM fct_nba_player_season
UNION ALL SELECT 'dim_nhl_players', 'table', count(*), 0 FROM dim_nhl_players
UNION ALL SELECT 'fct_nhl_player_season', 'table', count(*), 0 FROM fct_nhl_player_season
