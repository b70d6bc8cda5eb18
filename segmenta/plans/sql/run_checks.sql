-- Per configuration: seed count, distinct seed count, known metric, and overall validity.
SELECT run_id,
       CAST(len(seeds) AS INTEGER) AS n_seeds,
       CAST(len(list_distinct(seeds)) AS INTEGER) AS distinct_seeds,
       coalesce(metric IN ('EU', 'MH'), false) AS metric_ok,
       coalesce(metric IN ('EU', 'MH'), false) AND len(seeds) = k AND len(list_distinct(seeds)) = k AS ok
FROM run_specs
