SELECT *, CAST(year(CAST(CASE WHEN regexp_full_match(trim(game_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(game_date), '%Y-%m-%d') END AS DATE)) AS INTEGER) AS season FROM pitches
