-- Point lines with at least nine fields, unchanged.
SELECT line_id, value FROM {{point_parts}} WHERE len(p) >= 9
