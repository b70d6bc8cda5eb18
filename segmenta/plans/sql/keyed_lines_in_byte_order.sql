-- Keyed business and population lines together, numbered in byte order of the whole line.
SELECT row_number() OVER (ORDER BY line) AS position, line
FROM (SELECT line FROM {{keyed_business_lines}} UNION ALL SELECT line FROM {{keyed_population_lines}})
