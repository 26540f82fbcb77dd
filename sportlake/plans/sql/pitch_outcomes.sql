-- Deduplicated pitches with 0/1 plate-appearance outcome flags and a readable season.
-- uses: dedupe_pitches
SELECT *,
       CAST(year(CAST(CASE WHEN regexp_full_match(trim(game_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(trim(game_date), '%Y-%m-%d') END AS DATE)) AS INTEGER) AS season,
       CAST(CASE WHEN regexp_full_match(trim(game_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(trim(game_date), '%Y-%m-%d') END AS DATE) AS gd,
       CASE WHEN isnan(release_speed) THEN NULL ELSE release_speed END AS speed,
       CASE WHEN isnan(launch_speed) THEN NULL ELSE launch_speed END AS ls,
       CASE WHEN events IS NOT NULL THEN 1 ELSE 0 END AS f_pa,
       CASE WHEN events IS NOT NULL AND events NOT IN ('walk', 'intent_walk', 'hit_by_pitch', 'sac_fly',
            'sac_bunt', 'sac_fly_double_play', 'catcher_interf', 'truncated_pa') THEN 1 ELSE 0 END AS f_ab,
       CASE WHEN events IN ('single', 'double', 'triple', 'home_run') THEN 1 ELSE 0 END AS f_hits,
       CASE WHEN events = 'home_run' THEN 1 ELSE 0 END AS f_hr,
       CASE WHEN events IN ('strikeout', 'strikeout_double_play') THEN 1 ELSE 0 END AS f_so,
       CASE WHEN events IN ('walk', 'intent_walk') THEN 1 ELSE 0 END AS f_bb
FROM dedupe_pitches
