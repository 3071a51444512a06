-- Rows that repeat an earlier row in every column (nulls equal), per source table.
SELECT 'restaurants' AS table_name, CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c - 1) AS BIGINT) AS n_duplicates FROM (SELECT count(*) AS c FROM restaurants GROUP BY restaurant_id, restaurant_name, city, area, cuisine_type, restaurant_type, avg_price_for_two, has_online_ordering, has_table_booking, is_active) g
UNION ALL SELECT 'diners' AS table_name, CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c - 1) AS BIGINT) AS n_duplicates FROM (SELECT count(*) AS c FROM diners GROUP BY customer_id, age, is_premium_user) g
UNION ALL SELECT 'food_orders' AS table_name, CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c - 1) AS BIGINT) AS n_duplicates FROM (SELECT count(*) AS c FROM food_orders GROUP BY order_id, customer_id, restaurant_id, order_date, order_time_slot, order_status, payment_mode, total_amount, discount_applied, delivery_time_mins) g
UNION ALL SELECT 'reviews' AS table_name, CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c - 1) AS BIGINT) AS n_duplicates FROM (SELECT count(*) AS c FROM reviews GROUP BY order_id, restaurant_id, food_rating, delivery_rating, overall_rating) g
