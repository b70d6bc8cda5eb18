-- Size, mean rating and mean raw review count per seed-assignment cluster.
SELECT run_id, cluster_id, count(*) AS size, avg(rating) AS avg_rating, avg(review_count) AS avg_reviews
FROM {{seed_assigned_points}}
GROUP BY run_id, cluster_id
