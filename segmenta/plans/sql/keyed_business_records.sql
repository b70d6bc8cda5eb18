-- Business records of the keyed lines: payloads of several fields with a finite rating and 32-bit count.
SELECT line_id, zip, coalesce(p[1], '') AS city, coalesce(p[2], '') AS state, rating, review_count,
       coalesce(p[5], '') AS business_id, coalesce(p[6], '') AS name,
       list_filter(list_transform(string_split(coalesce(p[7], ''), '@'), lambda x: trim(x)), lambda x: x <> '')
         AS categories
FROM (
  SELECT line_id, zip, p,
         CASE WHEN regexp_full_match(coalesce(p[3], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(p[3] AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(coalesce(p[4], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END
           AS review_count
  FROM (SELECT line_id, zip,
               string_split(regexp_replace(payload, '(-delimiter-)+$', ''), '-delimiter-') AS p
        FROM {{keyed_line_parts}})
  WHERE len(p) > 1
)
WHERE rating IS NOT NULL AND isfinite(rating) AND review_count IS NOT NULL
