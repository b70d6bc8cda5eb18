-- The five most frequent categories of each seed-assignment cluster.
SELECT * FROM {{ranked_seed_cluster_categories}} WHERE rank <= 5
