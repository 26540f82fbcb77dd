-- Baseball franchise code per city: the franchise name without its last word.
SELECT regexp_replace(name, '\s+\S+$', '') AS city, min(abbreviation) AS team
FROM franchises WHERE sport = 'mlb' GROUP BY 1
