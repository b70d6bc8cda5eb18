-- The eight listing fields as text and whether the line is not a JSON object.
SELECT line_id, business_id, name, city, state, postal_code, stars, review_count, categories,
       NOT is_object AS corrupt
FROM {{listing_fields}}
