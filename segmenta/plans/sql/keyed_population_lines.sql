-- Census populations as zip-keyed population lines.
SELECT line_id, zip || '-joindelimiter-' || CAST(population AS VARCHAR) AS line FROM {{population_by_tokens}}
