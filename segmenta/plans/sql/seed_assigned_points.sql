-- Valid points with their seed-assignment cluster in every configuration.
SELECT a.run_id, a.cluster_id, p.*
FROM {{nearest_seed_per_run}} a JOIN {{valid_points}} p USING (line_id)
