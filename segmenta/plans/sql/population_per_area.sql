-- One row per zip: the largest population, the number of lines, whether the lines disagree.
SELECT zip, max(population) AS population, count(*) AS lines, min(population) <> max(population) AS conflicting
FROM {{population_by_tokens}}
GROUP BY zip
