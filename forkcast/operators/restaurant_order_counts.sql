-- Number of delivered orders of each restaurant.
SELECT restaurant_id, CAST(count(*) AS BIGINT) AS total_orders
FROM food_orders WHERE order_status = 'Delivered' AND restaurant_id IS NOT NULL GROUP BY restaurant_id
