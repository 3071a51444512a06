-- Mean overall rating of each reviewed restaurant over all its reviews.
SELECT restaurant_id, CAST(count(*) AS BIGINT) AS n_reviews, avg(overall_rating) AS avg_rating
FROM reviews WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
