-- Every postal area with its current businesses, their reviews and ratings, and reviews per resident.
SELECT a.zip, any_value(a.population) AS population, count(b.business_id) AS businesses,
       CAST(coalesce(sum(b.review_count), 0) AS BIGINT) AS reviews, avg(b.rating) AS avg_rating,
       CASE WHEN any_value(a.population) > 0 THEN coalesce(sum(b.review_count), 0) / any_value(a.population) END AS reviews_per_head
FROM {{population_per_area}} a LEFT JOIN {{current_business_records}} b ON a.zip = b.zip
GROUP BY a.zip
