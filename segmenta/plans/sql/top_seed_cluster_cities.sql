-- The five cities with most points in each seed-assignment cluster.
SELECT * FROM (
  SELECT run_id, cluster_id, value, n,
         CAST(row_number() OVER (PARTITION BY run_id, cluster_id ORDER BY n DESC, value) AS INTEGER) AS rank
  FROM {{seed_cluster_city_counts}})
WHERE rank <= 5
