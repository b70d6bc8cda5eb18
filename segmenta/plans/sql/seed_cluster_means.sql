-- Unrounded mean features and size per configuration and seed-assignment cluster.
SELECT run_id, cluster_id, avg(rating) AS rating, avg(popularity) AS popularity, count(*) AS size
FROM {{seed_assigned_points}}
GROUP BY run_id, cluster_id
