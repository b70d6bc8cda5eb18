-- Population records of the keyed lines: payloads without a field delimiter that are 32-bit integers.
SELECT line_id, zip, CAST(payload AS INTEGER) AS population
FROM {{keyed_line_parts}}
WHERE NOT contains(payload, '-delimiter-')
  AND regexp_full_match(payload, '[+-]?[0-9]+') AND TRY_CAST(payload AS INTEGER) IS NOT NULL
