-- Businesses whose zip has a census area, with that area's largest population.
SELECT b.line_id, b.zip, b.city, b.state, b.rating, b.review_count, b.business_id, b.name, b.categories,
       a.population
FROM {{typed_businesses}} b JOIN {{population_per_area}} a ON b.zip = a.zip
