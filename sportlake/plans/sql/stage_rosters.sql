SELECT season, team, player_id, week, trim(full_name) AS full_name, position, status, jersey_number,
       CAST(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(trim(birth_date), '%Y-%m-%d') END AS DATE) AS birth_date,
       CASE WHEN regexp_full_match(trim(height), '[0-9]+-[0-9]+')
                 THEN CAST(split_part(trim(height), '-', 1) AS INTEGER) * 12
                      + CAST(split_part(trim(height), '-', 2) AS INTEGER)
            WHEN regexp_full_match(trim(height), '[0-9]+') THEN CAST(trim(height) AS INTEGER)
       END AS height_inches,
       weight, college, years_exp, entry_year
FROM (SELECT DISTINCT * FROM rosters)
