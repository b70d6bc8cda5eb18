-- Businesses, level and spread of ratings, and mean review count per category in lower case.
SELECT category, count(*) AS n, avg(rating) AS avg_rating, stddev_pop(rating) AS rating_stddev, avg(review_count) AS avg_reviews
FROM (SELECT DISTINCT business_id, rating, review_count, lower(unnest(categories)) AS category FROM {{current_points}})
GROUP BY category
