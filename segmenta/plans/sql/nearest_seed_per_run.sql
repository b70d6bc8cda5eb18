-- Every point's nearest initial centre in every configuration under its metric, ties to the lowest id.
SELECT line_id, run_id, cluster_id
FROM (
  SELECT p.line_id, c.run_id, c.cluster_id,
         row_number() OVER (
           PARTITION BY p.line_id, c.run_id
           ORDER BY CASE WHEN c.metric = 'EU'
                         THEN sqrt((p.rating - c.seed_rating) * (p.rating - c.seed_rating)
                                   + (p.popularity - c.seed_popularity) * (p.popularity - c.seed_popularity))
                         ELSE abs(p.rating - c.seed_rating) + abs(p.popularity - c.seed_popularity) END,
                    c.cluster_id) AS rn
  FROM {{valid_points}} p CROSS JOIN {{seed_centres}} c
)
WHERE rn = 1
