-- Cleaned category occurrences per seed-assignment cluster.
SELECT run_id, cluster_id, value, count(*) AS n
FROM (SELECT run_id, cluster_id, unnest(categories) AS value FROM {{seed_assigned_points}})
GROUP BY run_id, cluster_id, value
