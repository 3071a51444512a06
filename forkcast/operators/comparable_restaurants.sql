WITH @master_ctes@
SELECT q.request_id, m.cuisine_type, count(*) AS n_restaurants, avg(m.total_orders) AS avg_orders, avg(m.avg_rating) AS avg_rating
FROM cuisine_requests q JOIN master m ON m.city = q.city AND 100 * abs(m.avg_price_for_two - q.budget) <= 20 * q.budget
WHERE m.cuisine_type IS NOT NULL
GROUP BY q.request_id, m.cuisine_type
