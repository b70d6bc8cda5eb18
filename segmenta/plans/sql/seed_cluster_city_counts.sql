-- Points per seed-assignment cluster and city.
SELECT run_id, cluster_id, city AS value, count(*) AS n FROM {{seed_assigned_points}} GROUP BY run_id, cluster_id, city
