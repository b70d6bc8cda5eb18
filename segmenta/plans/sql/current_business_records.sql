-- One record per business_id: the largest review count, ties to the latest line.
SELECT line_id, zip, city, state, rating, review_count, business_id, name, categories
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC, line_id DESC) AS rn
      FROM {{typed_businesses}})
WHERE rn = 1
