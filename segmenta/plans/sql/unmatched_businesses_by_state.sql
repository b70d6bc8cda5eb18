-- Businesses without a census area for their zip, counted per state.
SELECT state, count(*) AS n
FROM {{typed_businesses}} b
WHERE NOT EXISTS (SELECT 1 FROM {{population_per_area}} a WHERE a.zip = b.zip)
GROUP BY state
