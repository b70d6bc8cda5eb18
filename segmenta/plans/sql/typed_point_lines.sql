-- Point lines with their fields typed; rating, review_count and population are null when malformed.
SELECT line_id, p,
       CASE WHEN regexp_full_match(p[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(p[4] AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS INTEGER) END AS review_count,
       CASE WHEN regexp_full_match(p[9], '[+-]?[0-9]+') THEN TRY_CAST(p[9] AS INTEGER) END AS population
FROM {{point_parts}}
