-- Keyed business lines joined to the largest population of their zip, with popularity.
SELECT b.*, a.population,
       CASE WHEN a.population > 0 THEN b.review_count / a.population ELSE CAST(b.review_count AS DOUBLE) END
         AS popularity
FROM {{keyed_business_records}} b
JOIN (SELECT zip, max(population) AS population FROM {{keyed_population_records}} GROUP BY zip) a
  ON b.zip = a.zip
