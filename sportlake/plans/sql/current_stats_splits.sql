-- uses: stats_splits
WITH pages AS (
  SELECT page_id FROM (
    SELECT page_id, row_number() OVER (PARTITION BY season, stat_group, team_id, "offset"
                                       ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM stats_pages WHERE json_valid(body)) WHERE rn = 1)
SELECT * FROM stats_splits WHERE page_id IN (SELECT page_id FROM pages)
