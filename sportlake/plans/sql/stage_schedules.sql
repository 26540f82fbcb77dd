WITH g AS (SELECT DISTINCT * FROM team_games)
SELECT CAST(season AS INTEGER) AS season, team,
       CAST(try_strptime(CAST(season AS VARCHAR) || ' '
            || regexp_extract(Date, ',\s*([A-Za-z]{3})[A-Za-z]*\s+([0-9]{1,2})', 1) || ' '
            || regexp_extract(Date, ',\s*([A-Za-z]{3})[A-Za-z]*\s+([0-9]{1,2})', 2),
            '%Y %b %d') AS DATE) AS game_date,
       coalesce(TRY_CAST(regexp_extract(Date, '\(([0-9]+)\)\s*$', 1) AS INTEGER), 1) AS game_number,
       Home_Away = 'Home' AS is_home,
       Opp AS opponent,
       CASE WHEN W_L IS NOT NULL THEN substring(W_L, 1, 1) END AS result,
       CASE WHEN W_L IS NOT NULL THEN ends_with(W_L, '-wo') END AS walk_off,
       R AS runs_for, RA AS runs_against,
       CASE WHEN W_L IS NOT NULL THEN coalesce(Inn, 9) END AS innings,
       Win AS winning_pitcher, Loss AS losing_pitcher, Save AS save_pitcher,
       CASE WHEN regexp_full_match(trim(Time), '[0-9]+:[0-5][0-9]')
            THEN CAST(split_part(trim(Time), ':', 1) AS INTEGER) * 60
                 + CAST(split_part(trim(Time), ':', 2) AS INTEGER) END AS duration_minutes,
       D_N AS day_night, Attendance AS attendance
FROM g
