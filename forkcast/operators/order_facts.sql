-- Orders with their restaurant's price and each review's rating.
SELECT o.order_id, o.restaurant_id, o.total_amount, o.discount_applied, o.delivery_time_mins, r.avg_price_for_two, v.overall_rating
FROM food_orders o
JOIN restaurants r ON r.restaurant_id = o.restaurant_id
LEFT JOIN reviews v ON v.order_id = o.order_id
