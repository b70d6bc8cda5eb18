-- Every listing line typed, with the first reason it cannot become a business (null when it can).
SELECT line_id, value,
       coalesce(postal_code, '') AS zip, coalesce(city, '') AS city, coalesce(state, '') AS state,
       rating, review_count_value AS review_count, coalesce(business_id, '') AS business_id, coalesce(name, '') AS name,
       coalesce(list_filter(list_transform(string_split(categories, ', '), lambda x: trim(x)), lambda x: x <> ''),
                []::VARCHAR[]) AS categories,
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN rating IS NULL THEN 'bad_stars'
            WHEN review_count_value IS NULL THEN 'bad_review_count' END AS reason
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(stars, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(stars AS DOUBLE))
              THEN TRY_CAST(stars AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(review_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND TRY_CAST(review_count AS DOUBLE) >= -2147483648
                   AND TRY_CAST(review_count AS DOUBLE) < 2147483648
              THEN CAST(trunc(TRY_CAST(review_count AS DOUBLE)) AS INTEGER) END AS review_count_value
  FROM (SELECT line_id, value, is_object, business_id, name, city, state, postal_code, stars,
               review_count, categories FROM {{listing_fields}})
)
