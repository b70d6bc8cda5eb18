-- For each category the five areas whose businesses fall furthest below an even spread over all residents.
WITH areas AS (SELECT zip, max(population) AS population FROM {{population_from_csv}} GROUP BY zip HAVING max(population) > 0),
counts AS (SELECT category, zip, count(*) AS n
           FROM (SELECT DISTINCT business_id, zip, lower(unnest(categories)) AS category FROM {{current_business_records}} WHERE zip IN (SELECT zip FROM areas))
           GROUP BY category, zip),
totals AS (SELECT category, sum(n) AS businesses FROM counts GROUP BY category),
every AS (SELECT t.category, a.zip, a.population, coalesce(c.n, 0) AS n,
                 CAST(a.population * t.businesses AS DOUBLE) / (SELECT sum(population) FROM areas) AS expected
          FROM areas a CROSS JOIN totals t LEFT JOIN counts c ON c.category = t.category AND c.zip = a.zip)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY round(expected - n, 6) DESC, zip) AS INTEGER) AS rank, zip, population, n, expected
FROM every QUALIFY rank <= 5
