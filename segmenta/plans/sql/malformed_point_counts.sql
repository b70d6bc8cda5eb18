-- Point lines the reader rejects, by reason.
SELECT reason, count(*) AS n
FROM (
  SELECT CASE WHEN len(p) < 9 THEN 'short'
              WHEN rating IS NULL OR NOT isfinite(rating) OR review_count IS NULL OR population IS NULL
              THEN 'bad_number' END AS reason
  FROM {{typed_point_lines}}
)
WHERE reason IS NOT NULL
GROUP BY reason
