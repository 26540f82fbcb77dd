WITH listed AS (SELECT abbreviation AS code FROM franchises WHERE sport = 'mlb'),
used AS (
  SELECT code, count(*) AS rows, bool_or(as_team) AS as_team FROM (
    SELECT unnest(list_distinct([team, Opp])) AS code, team AS t FROM team_games)
    CROSS JOIN LATERAL (SELECT code = t AS as_team)
  WHERE code IS NOT NULL GROUP BY code)
SELECT code, 'unknown' AS problem, rows FROM used WHERE code NOT IN (SELECT code FROM listed)
UNION ALL
SELECT l.code, 'missing', CAST(0 AS BIGINT) FROM listed l LEFT JOIN used u ON u.code = l.code
WHERE u.code IS NULL OR NOT u.as_team
