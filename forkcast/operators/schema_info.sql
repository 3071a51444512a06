-- Position, stored type and non-null count of every column of the four source tables.
SELECT table_name, CAST(position AS INT) AS position, column_name, data_type, n_non_null FROM (
  SELECT 'restaurants' AS table_name, 0 AS position, 'restaurant_id' AS column_name, 'bigint' AS data_type, CAST(count(restaurant_id) AS BIGINT) AS n_non_null FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 1 AS position, 'restaurant_name' AS column_name, 'string' AS data_type, CAST(count(restaurant_name) AS BIGINT) AS n_non_null FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 2 AS position, 'city' AS column_name, 'string' AS data_type, CAST(count(city) AS BIGINT) AS n_non_null FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 3 AS position, 'area' AS column_name, 'string' AS data_type, CAST(count(area) AS BIGINT) AS n_non_null FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 4 AS position, 'cuisine_type' AS column_name, 'string' AS data_type, CAST(count(cuisine_type) AS BIGINT) AS n_non_null FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 5 AS position, 'restaurant_type' AS column_name, 'string' AS data_type, CAST(count(restaurant_type) AS BIGINT) AS n_non_null FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 6 AS position, 'avg_price_for_two' AS column_name, 'double' AS data_type, CAST(count(avg_price_for_two) AS BIGINT) AS n_non_null FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 7 AS position, 'has_online_ordering' AS column_name, 'boolean' AS data_type, CAST(count(has_online_ordering) AS BIGINT) AS n_non_null FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 8 AS position, 'has_table_booking' AS column_name, 'boolean' AS data_type, CAST(count(has_table_booking) AS BIGINT) AS n_non_null FROM restaurants
  UNION ALL SELECT 'restaurants' AS table_name, 9 AS position, 'is_active' AS column_name, 'boolean' AS data_type, CAST(count(is_active) AS BIGINT) AS n_non_null FROM restaurants
  UNION ALL SELECT 'diners' AS table_name, 0 AS position, 'customer_id' AS column_name, 'bigint' AS data_type, CAST(count(customer_id) AS BIGINT) AS n_non_null FROM diners
  UNION ALL SELECT 'diners' AS table_name, 1 AS position, 'age' AS column_name, 'int' AS data_type, CAST(count(age) AS BIGINT) AS n_non_null FROM diners
  UNION ALL SELECT 'diners' AS table_name, 2 AS position, 'is_premium_user' AS column_name, 'boolean' AS data_type, CAST(count(is_premium_user) AS BIGINT) AS n_non_null FROM diners
  UNION ALL SELECT 'food_orders' AS table_name, 0 AS position, 'order_id' AS column_name, 'bigint' AS data_type, CAST(count(order_id) AS BIGINT) AS n_non_null FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 1 AS position, 'customer_id' AS column_name, 'bigint' AS data_type, CAST(count(customer_id) AS BIGINT) AS n_non_null FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 2 AS position, 'restaurant_id' AS column_name, 'bigint' AS data_type, CAST(count(restaurant_id) AS BIGINT) AS n_non_null FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 3 AS position, 'order_date' AS column_name, 'string' AS data_type, CAST(count(order_date) AS BIGINT) AS n_non_null FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 4 AS position, 'order_time_slot' AS column_name, 'string' AS data_type, CAST(count(order_time_slot) AS BIGINT) AS n_non_null FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 5 AS position, 'order_status' AS column_name, 'string' AS data_type, CAST(count(order_status) AS BIGINT) AS n_non_null FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 6 AS position, 'payment_mode' AS column_name, 'string' AS data_type, CAST(count(payment_mode) AS BIGINT) AS n_non_null FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 7 AS position, 'total_amount' AS column_name, 'double' AS data_type, CAST(count(total_amount) AS BIGINT) AS n_non_null FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 8 AS position, 'discount_applied' AS column_name, 'double' AS data_type, CAST(count(discount_applied) AS BIGINT) AS n_non_null FROM food_orders
  UNION ALL SELECT 'food_orders' AS table_name, 9 AS position, 'delivery_time_mins' AS column_name, 'double' AS data_type, CAST(count(delivery_time_mins) AS BIGINT) AS n_non_null FROM food_orders
  UNION ALL SELECT 'reviews' AS table_name, 0 AS position, 'order_id' AS column_name, 'bigint' AS data_type, CAST(count(order_id) AS BIGINT) AS n_non_null FROM reviews
  UNION ALL SELECT 'reviews' AS table_name, 1 AS position, 'restaurant_id' AS column_name, 'bigint' AS data_type, CAST(count(restaurant_id) AS BIGINT) AS n_non_null FROM reviews
  UNION ALL SELECT 'reviews' AS table_name, 2 AS position, 'food_rating' AS column_name, 'double' AS data_type, CAST(count(food_rating) AS BIGINT) AS n_non_null FROM reviews
  UNION ALL SELECT 'reviews' AS table_name, 3 AS position, 'delivery_rating' AS column_name, 'double' AS data_type, CAST(count(delivery_rating) AS BIGINT) AS n_non_null FROM reviews
  UNION ALL SELECT 'reviews' AS table_name, 4 AS position, 'overall_rating' AS column_name, 'double' AS data_type, CAST(count(overall_rating) AS BIGINT) AS n_non_null FROM reviews
) s
