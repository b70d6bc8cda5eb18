-- Clustering points from listings and census lines, with popularity.
SELECT *, CASE WHEN population > 0 THEN review_count / population ELSE CAST(review_count AS DOUBLE) END
          AS popularity
FROM {{businesses_with_population}}
