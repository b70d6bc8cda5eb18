-- Census lines read as quoted CSV: zip from the second field, population from the third without commas.
SELECT line_id, regexp_replace(area, '^ZCTA5 ', '') AS zip, CAST(replace(total, ',', '') AS INTEGER) AS population
FROM (
  SELECT line_id,
         CASE WHEN len(f) >= 3 THEN trim(f[2], '"') END AS area,
         CASE WHEN len(f) >= 3 THEN trim(f[3], '"') END AS total
  FROM (SELECT line_id, regexp_extract_all(value, '"[^"]*"|[^,]+') AS f FROM census_lines)
)
WHERE regexp_full_match(replace(total, ',', ''), '[+-]?[0-9]+') AND TRY_CAST(replace(total, ',', '') AS INTEGER) IS NOT NULL
