-- Mean overall rating per cuisine over reviews matched by their own restaurant_id.
SELECT r.cuisine_type, avg(v.overall_rating) AS avg_rating
FROM reviews v JOIN restaurants r ON r.restaurant_id = v.restaurant_id
WHERE r.cuisine_type IS NOT NULL
GROUP BY r.cuisine_type
