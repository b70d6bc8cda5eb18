-- Popularity with floored (integer) division next to the true ratio.
SELECT line_id,
       CASE WHEN population > 0 THEN CAST(floor(review_count / population) AS DOUBLE)
            ELSE CAST(review_count AS DOUBLE) END AS popularity,
       popularity AS ratio
FROM {{valid_points}}
