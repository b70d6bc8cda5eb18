-- Listing lines with the eight fields as text: a JSON string's content, a number's literal, null when absent.
SELECT line_id, value, is_object,
       CASE WHEN is_object THEN json_extract_string(value, '$.business_id') END AS business_id,
       CASE WHEN is_object THEN json_extract_string(value, '$.name') END AS name,
       CASE WHEN is_object THEN json_extract_string(value, '$.city') END AS city,
       CASE WHEN is_object THEN json_extract_string(value, '$.state') END AS state,
       CASE WHEN is_object THEN json_extract_string(value, '$.postal_code') END AS postal_code,
       CASE WHEN is_object THEN json_extract_string(value, '$.stars') END AS stars,
       CASE WHEN is_object THEN json_extract_string(value, '$.review_count') END AS review_count,
       CASE WHEN is_object THEN json_extract_string(value, '$.categories') END AS categories
FROM (
  SELECT line_id, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
  FROM listing_lines
)
