-- All categories of each seed-assignment cluster ranked by count, ties by value.
SELECT run_id, cluster_id, value, n,
       CAST(row_number() OVER (PARTITION BY run_id, cluster_id ORDER BY n DESC, value) AS INTEGER) AS rank
FROM {{seed_cluster_category_counts}}
