SELECT 'pitches' AS "table", 'events' AS "column", events AS value, count(*) AS rows FROM pitches
WHERE events IS NOT NULL AND events NOT IN ('field_out', 'strikeout', 'single', 'walk', 'double',
  'home_run', 'force_out', 'grounded_into_double_play', 'hit_by_pitch', 'sac_fly', 'field_error',
  'triple', 'double_play')
GROUP BY events
UNION ALL
SELECT 'league_games', 'sport', sport, count(*) FROM league_games
WHERE sport IS NOT NULL AND sport NOT IN ('nfl', 'nba', 'nhl')
GROUP BY sport
