-- Number of null values in every column of the four source tables.
SELECT 'restaurants' AS table_name, 'restaurant_id' AS column_name, CAST(count(*) - count(restaurant_id) AS BIGINT) AS n_null FROM restaurants
UNION ALL SELECT 'restaurants' AS table_name, 'restaurant_name' AS column_name, CAST(count(*) - count(restaurant_name) AS BIGINT) AS n_null FROM restaurants
UNION ALL SELECT 'restaurants' AS table_name, 'city' AS column_name, CAST(count(*) - count(city) AS BIGINT) AS n_null FROM restaurants
UNION ALL SELECT 'restaurants' AS table_name, 'area' AS column_name, CAST(count(*) - count(area) AS BIGINT) AS n_null FROM restaurants
UNION ALL SELECT 'restaurants' AS table_name, 'cuisine_type' AS column_name, CAST(count(*) - count(cuisine_type) AS BIGINT) AS n_null FROM restaurants
UNION ALL SELECT 'restaurants' AS table_name, 'restaurant_type' AS column_name, CAST(count(*) - count(restaurant_type) AS BIGINT) AS n_null FROM restaurants
UNION ALL SELECT 'restaurants' AS table_name, 'avg_price_for_two' AS column_name, CAST(count(*) - count(avg_price_for_two) AS BIGINT) AS n_null FROM restaurants
UNION ALL SELECT 'restaurants' AS table_name, 'has_online_ordering' AS column_name, CAST(count(*) - count(has_online_ordering) AS BIGINT) AS n_null FROM restaurants
UNION ALL SELECT 'restaurants' AS table_name, 'has_table_booking' AS column_name, CAST(count(*) - count(has_table_booking) AS BIGINT) AS n_null FROM restaurants
UNION ALL SELECT 'restaurants' AS table_name, 'is_active' AS column_name, CAST(count(*) - count(is_active) AS BIGINT) AS n_null FROM restaurants
UNION ALL SELECT 'diners' AS table_name, 'customer_id' AS column_name, CAST(count(*) - count(customer_id) AS BIGINT) AS n_null FROM diners
UNION ALL SELECT 'diners' AS table_name, 'age' AS column_name, CAST(count(*) - count(age) AS BIGINT) AS n_null FROM diners
UNION ALL SELECT 'diners' AS table_name, 'is_premium_user' AS column_name, CAST(count(*) - count(is_premium_user) AS BIGINT) AS n_null FROM diners
UNION ALL SELECT 'food_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) - count(order_id) AS BIGINT) AS n_null FROM food_orders
UNION ALL SELECT 'food_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) - count(customer_id) AS BIGINT) AS n_null FROM food_orders
UNION ALL SELECT 'food_orders' AS table_name, 'restaurant_id' AS column_name, CAST(count(*) - count(restaurant_id) AS BIGINT) AS n_null FROM food_orders
UNION ALL SELECT 'food_orders' AS table_name, 'order_date' AS column_name, CAST(count(*) - count(order_date) AS BIGINT) AS n_null FROM food_orders
UNION ALL SELECT 'food_orders' AS table_name, 'order_time_slot' AS column_name, CAST(count(*) - count(order_time_slot) AS BIGINT) AS n_null FROM food_orders
UNION ALL SELECT 'food_orders' AS table_name, 'order_status' AS column_name, CAST(count(*) - count(order_status) AS BIGINT) AS n_null FROM food_orders
UNION ALL SELECT 'food_orders' AS table_name, 'payment_mode' AS column_name, CAST(count(*) - count(payment_mode) AS BIGINT) AS n_null FROM food_orders
UNION ALL SELECT 'food_orders' AS table_name, 'total_amount' AS column_name, CAST(count(*) - count(total_amount) AS BIGINT) AS n_null FROM food_orders
UNION ALL SELECT 'food_orders' AS table_name, 'discount_applied' AS column_name, CAST(count(*) - count(discount_applied) AS BIGINT) AS n_null FROM food_orders
UNION ALL SELECT 'food_orders' AS table_name, 'delivery_time_mins' AS column_name, CAST(count(*) - count(delivery_time_mins) AS BIGINT) AS n_null FROM food_orders
UNION ALL SELECT 'reviews' AS table_name, 'order_id' AS column_name, CAST(count(*) - count(order_id) AS BIGINT) AS n_null FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'restaurant_id' AS column_name, CAST(count(*) - count(restaurant_id) AS BIGINT) AS n_null FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'food_rating' AS column_name, CAST(count(*) - count(food_rating) AS BIGINT) AS n_null FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'delivery_rating' AS column_name, CAST(count(*) - count(delivery_rating) AS BIGINT) AS n_null FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'overall_rating' AS column_name, CAST(count(*) - count(overall_rating) AS BIGINT) AS n_null FROM reviews
