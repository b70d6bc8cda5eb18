-- Distinct (rating, popularity) pairs with the number of points holding each.
SELECT rating, popularity, count(*) AS n FROM {{valid_points}} GROUP BY rating, popularity
