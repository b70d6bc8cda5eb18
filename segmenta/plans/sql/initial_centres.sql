-- Four initial centres: distinct pairs keyed by their smallest MD5 of '1:' and business id.
SELECT CAST(rn - 1 AS INTEGER) AS cluster_id, rating, popularity
FROM (
  SELECT rating, popularity, row_number() OVER (ORDER BY key, rating, popularity) AS rn
  FROM (SELECT rating, popularity, min(md5('1:' || business_id)) AS key
        FROM {{valid_points}} GROUP BY rating, popularity)
)
WHERE rn <= 4
