WITH seasons AS (SELECT game_id, max(season) AS season FROM league_games GROUP BY game_id)
SELECT p.game_id, p.play_id, p.posteam, p.defteam, p.qtr, p.down, p.ydstogo, p.yardline_100,
       p.play_type, p.yards_gained, p.touchdown, p.passer_player_id, p.rusher_player_id,
       p.receiver_player_id, CASE WHEN isnan(p.epa) THEN NULL ELSE p.epa END AS epa,
       CASE WHEN isnan(p.wp) THEN NULL ELSE p.wp END AS wp, p."desc", s.season
FROM (SELECT DISTINCT * FROM plays) p LEFT JOIN seasons s ON s.game_id = p.game_id
