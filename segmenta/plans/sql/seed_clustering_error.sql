-- Per configuration: squared Euclidean distance of points to their seed-assignment cluster means.
SELECT a.run_id, sum((a.rating - m.rating) * (a.rating - m.rating)
                     + (a.popularity - m.popularity) * (a.popularity - m.popularity)) AS sse
FROM {{seed_assigned_points}} a JOIN {{seed_cluster_means}} m USING (run_id, cluster_id)
GROUP BY a.run_id
