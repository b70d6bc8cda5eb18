-- Every point's Euclidean and Manhattan distance to each initial centre of the first configuration.
SELECT p.line_id, c.cluster_id,
       sqrt((p.rating - c.seed_rating) * (p.rating - c.seed_rating)
            + (p.popularity - c.seed_popularity) * (p.popularity - c.seed_popularity)) AS euclidean,
       abs(p.rating - c.seed_rating) + abs(p.popularity - c.seed_popularity) AS manhattan
FROM {{valid_points}} p
CROSS JOIN (SELECT * FROM {{seed_centres}} WHERE run_id = (SELECT min(run_id) FROM run_specs)) c
