-- Business records of the usable listing lines.
SELECT line_id, zip, city, state, rating, review_count, business_id, name, categories
FROM {{typed_listings}} WHERE reason IS NULL
