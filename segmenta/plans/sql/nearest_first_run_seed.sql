-- Every point's Euclidean-nearest initial centre of the first configuration, ties to the lowest id.
SELECT line_id, cluster_id
FROM (SELECT line_id, cluster_id,
             row_number() OVER (PARTITION BY line_id ORDER BY euclidean, cluster_id) AS rn
      FROM {{distances_to_first_run_seeds}})
WHERE rn = 1
