-- Category lists of every JSON listing with a business_id: cleaned, and exactly as split.
SELECT line_id, business_id, categories AS raw,
       coalesce(list_filter(list_transform(string_split(categories, ', '), lambda x: trim(x)), lambda x: x <> ''),
                []::VARCHAR[]) AS categories,
       coalesce(string_split(categories, ', '), []::VARCHAR[]) AS raw_categories
FROM {{listing_fields}}
WHERE is_object AND business_id IS NOT NULL
