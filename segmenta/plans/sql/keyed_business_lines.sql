-- Usable listings as zip-keyed business lines.
SELECT line_id,
       zip || '-joindelimiter-' || concat_ws('-delimiter-', city, state, CAST(rating AS VARCHAR),
                                             CAST(review_count AS VARCHAR), business_id, name,
                                             array_to_string(categories, '@')) AS line
FROM {{typed_businesses}}
