-- Points of current business records in known postal areas.
SELECT b.line_id, b.zip, b.city, b.state, b.rating, b.review_count, b.business_id, b.name, b.categories, a.population,
       CASE WHEN a.population > 0 THEN b.review_count / a.population ELSE CAST(b.review_count AS DOUBLE) END AS popularity
FROM {{current_business_records}} b JOIN {{population_per_area}} a ON a.zip = b.zip
