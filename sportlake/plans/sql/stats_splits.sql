-- Every split of every valid stats page, with the page's identity, fetch time and split position.
SELECT page_id, season AS page_season, stat_group, team_id, "offset", fetched_at,
       unnest(json_extract(body, '$.stats[0].splits[*]')) AS s,
       generate_subscripts(json_extract(body, '$.stats[0].splits[*]'), 1) - 1 AS split_pos
FROM stats_pages WHERE json_valid(body)
