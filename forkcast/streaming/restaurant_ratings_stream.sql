-- Review count and mean rating per restaurant over every review read by the stream.
SELECT restaurant_id, CAST(count(*) AS BIGINT) AS n_reviews, avg(overall_rating) AS avg_rating
FROM reviews WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
