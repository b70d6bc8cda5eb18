-- Points per seed-assignment cluster and state.
SELECT run_id, cluster_id, state AS value, count(*) AS n FROM {{seed_assigned_points}} GROUP BY run_id, cluster_id, state
