-- Keyed lines split at the first key delimiter into zip and payload.
SELECT line_id, substr(value, 1, pos - 1) AS zip, substr(value, pos + 15) AS payload
FROM (SELECT line_id, value, instr(value, '-joindelimiter-') AS pos FROM keyed_lines)
WHERE pos > 0
