-- Exactly five Euclidean assign-and-average iterations from the four initial centres.
-- Each iteration assigns every point to its nearest centre (ties to the lowest id) and
-- replaces each centre by its points' mean rounded to six decimals; empty centres drop out.
WITH pts AS {{valid_points}},
c0 AS (SELECT cluster_id, rating, popularity FROM {{initial_centres}}),
a1 AS (
  SELECT line_id, rating, popularity, cluster_id FROM (
    SELECT p.line_id, p.rating, p.popularity, c.cluster_id,
           row_number() OVER (PARTITION BY p.line_id
                              ORDER BY sqrt((p.rating - c.rating) * (p.rating - c.rating)
                                            + (p.popularity - c.popularity) * (p.popularity - c.popularity)),
                                       c.cluster_id) AS rn
    FROM pts p CROSS JOIN c0 c)
  WHERE rn = 1),
c1 AS (
  SELECT cluster_id, round(avg(rating), 6) AS rating, round(avg(popularity), 6) AS popularity, count(*) AS size
  FROM a1 GROUP BY cluster_id),
a2 AS (
  SELECT line_id, rating, popularity, cluster_id FROM (
    SELECT p.line_id, p.rating, p.popularity, c.cluster_id,
           row_number() OVER (PARTITION BY p.line_id
                              ORDER BY sqrt((p.rating - c.rating) * (p.rating - c.rating)
                                            + (p.popularity - c.popularity) * (p.popularity - c.popularity)),
                                       c.cluster_id) AS rn
    FROM pts p CROSS JOIN c1 c)
  WHERE rn = 1),
c2 AS (
  SELECT cluster_id, round(avg(rating), 6) AS rating, round(avg(popularity), 6) AS popularity, count(*) AS size
  FROM a2 GROUP BY cluster_id),
a3 AS (
  SELECT line_id, rating, popularity, cluster_id FROM (
    SELECT p.line_id, p.rating, p.popularity, c.cluster_id,
           row_number() OVER (PARTITION BY p.line_id
                              ORDER BY sqrt((p.rating - c.rating) * (p.rating - c.rating)
                                            + (p.popularity - c.popularity) * (p.popularity - c.popularity)),
                                       c.cluster_id) AS rn
    FROM pts p CROSS JOIN c2 c)
  WHERE rn = 1),
c3 AS (
  SELECT cluster_id, round(avg(rating), 6) AS rating, round(avg(popularity), 6) AS popularity, count(*) AS size
  FROM a3 GROUP BY cluster_id),
a4 AS (
  SELECT line_id, rating, popularity, cluster_id FROM (
    SELECT p.line_id, p.rating, p.popularity, c.cluster_id,
           row_number() OVER (PARTITION BY p.line_id
                              ORDER BY sqrt((p.rating - c.rating) * (p.rating - c.rating)
                                            + (p.popularity - c.popularity) * (p.popularity - c.popularity)),
                                       c.cluster_id) AS rn
    FROM pts p CROSS JOIN c3 c)
  WHERE rn = 1),
c4 AS (
  SELECT cluster_id, round(avg(rating), 6) AS rating, round(avg(popularity), 6) AS popularity, count(*) AS size
  FROM a4 GROUP BY cluster_id),
a5 AS (
  SELECT line_id, rating, popularity, cluster_id FROM (
    SELECT p.line_id, p.rating, p.popularity, c.cluster_id,
           row_number() OVER (PARTITION BY p.line_id
                              ORDER BY sqrt((p.rating - c.rating) * (p.rating - c.rating)
                                            + (p.popularity - c.popularity) * (p.popularity - c.popularity)),
                                       c.cluster_id) AS rn
    FROM pts p CROSS JOIN c4 c)
  WHERE rn = 1),
c5 AS (
  SELECT cluster_id, round(avg(rating), 6) AS rating, round(avg(popularity), 6) AS popularity, count(*) AS size
  FROM a5 GROUP BY cluster_id)
SELECT cluster_id, rating, popularity, size FROM c5
