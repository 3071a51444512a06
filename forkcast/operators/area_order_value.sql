-- Mean value of delivered orders in each area name.
SELECT r.area, CAST(count(*) AS BIGINT) AS n_orders, avg(o.total_amount) AS avg_order_value
FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE o.order_status = 'Delivered'
GROUP BY r.area
