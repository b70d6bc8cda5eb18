-- Every configuration's initial centres, cluster i being the i-th seed from 0.
SELECT run_id, k, metric, CAST(i - 1 AS INTEGER) AS cluster_id,
       seeds[i].rating AS seed_rating, seeds[i].popularity AS seed_popularity
FROM (SELECT run_id, k, metric, seeds, unnest(generate_series(1, len(seeds))) AS i FROM run_specs)
