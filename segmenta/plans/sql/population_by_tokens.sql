-- Census lines read by token position: quotes deleted, commas as spaces, tokens 2 and 3 (from 0).
SELECT line_id, t[3] AS zip, CAST(t[4] AS INTEGER) AS population
FROM (SELECT line_id, string_split(replace(replace(value, '"', ''), ',', ' '), ' ') AS t FROM census_lines)
WHERE len(t) >= 4 AND regexp_full_match(t[4], '[+-]?[0-9]+') AND TRY_CAST(t[4] AS INTEGER) IS NOT NULL
