-- Point lines split on the literal field delimiter, trailing empty fields dropped.
SELECT line_id, value,
       string_split(regexp_replace(value, '(-delimiter-)+$', ''), '-delimiter-') AS p
FROM point_lines
