WITH r AS (SELECT * FROM leaderboard_csv),
h AS (
  SELECT extract_id,
         list_transform(regexp_extract_all(',' || regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''),
                        ',("[^"]*"|[^,]*)', 1), lambda x: replace(x, '"', '')) AS hdr
  FROM r WHERE line_no = 1),
d AS (
  SELECT extract_id, line_no, season, division, role,
         list_transform(regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("[^"]*"|[^,]*)', 1),
                        lambda x: replace(x, '"', '')) AS f
  FROM r WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> ''),
j AS (SELECT d.*, h.hdr FROM d JOIN h USING (extract_id)),
v AS (
  SELECT extract_id, line_no, season, division, role,
         f[list_position(hdr, 'last_name, first_name')] AS raw_name,
         TRY_CAST(f[list_position(hdr, 'player_id')] AS BIGINT) AS player_id,
         TRY_CAST(f[list_position(hdr, 'year')] AS INTEGER) AS year,
         TRY_CAST(f[list_position(hdr, 'pa')] AS INTEGER) AS pa,
         TRY_CAST(f[list_position(hdr, 'bip')] AS INTEGER) AS bip,
         TRY_CAST(f[list_position(hdr, 'ba')] AS DOUBLE) AS ba,
         TRY_CAST(f[list_position(hdr, 'est_ba')] AS DOUBLE) AS est_ba,
         TRY_CAST(f[list_position(hdr, 'slg')] AS DOUBLE) AS slg,
         TRY_CAST(f[list_position(hdr, 'est_slg')] AS DOUBLE) AS est_slg,
         TRY_CAST(f[list_position(hdr, 'woba')] AS DOUBLE) AS woba,
         TRY_CAST(f[list_position(hdr, 'est_woba')] AS DOUBLE) AS est_woba,
         TRY_CAST(f[list_position(hdr, 'barrel_batted_rate')] AS DOUBLE) AS barrel_batted_rate,
         TRY_CAST(f[list_position(hdr, 'hard_hit_percent')] AS DOUBLE) AS hard_hit_percent,
         TRY_CAST(f[list_position(hdr, 'sprint_speed')] AS DOUBLE) AS sprint_speed
  FROM j WHERE len(f) = 14)
SELECT extract_id, line_no, season, division, player_id,
       CASE WHEN strpos(raw_name, ', ') > 0
            THEN substr(raw_name, strpos(raw_name, ', ') + 2) || ' ' || split_part(raw_name, ', ', 1)
            ELSE raw_name END AS player_name,
       year, pa, bip, ba, est_ba, slg, est_slg, woba, est_woba, barrel_batted_rate, hard_hit_percent,
       sprint_speed, role
FROM v WHERE player_id IS NOT NULL
