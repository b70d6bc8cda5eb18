-- One update step per configuration: means rounded to six decimals and squared movement from the seed.
SELECT m.run_id, m.cluster_id, m.rating, m.popularity, m.size,
       (m.rating - c.seed_rating) * (m.rating - c.seed_rating)
       + (m.popularity - c.seed_popularity) * (m.popularity - c.seed_popularity) AS shift
FROM (SELECT run_id, cluster_id, round(avg(rating), 6) AS rating, round(avg(popularity), 6) AS popularity,
             count(*) AS size
      FROM {{seed_assigned_points}} GROUP BY run_id, cluster_id) m
JOIN {{seed_centres}} c USING (run_id, cluster_id)
