-- Listing lines that cannot become businesses, with the reason and the line unchanged.
SELECT line_id, reason, value FROM {{typed_listings}} WHERE reason IS NOT NULL
