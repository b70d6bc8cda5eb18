-- Number of point lines with at least six fields.
SELECT count(*) FILTER (WHERE len(p) >= 6) AS n FROM {{point_parts}}
