-- Valid clustering points: nine or more fields with a finite rating and 32-bit review count and population.
SELECT line_id, p[1] AS zip, p[2] AS city, p[3] AS state, rating, review_count,
       p[6] AS business_id, p[7] AS name,
       list_filter(list_transform(string_split(p[8], '@'), lambda x: trim(x)), lambda x: x <> '') AS categories,
       population,
       CASE WHEN population > 0 THEN review_count / population ELSE CAST(review_count AS DOUBLE) END AS popularity
FROM {{typed_point_lines}}
WHERE len(p) >= 9 AND rating IS NOT NULL AND isfinite(rating)
  AND review_count IS NOT NULL AND population IS NOT NULL
