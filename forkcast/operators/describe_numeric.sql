-- Count, mean, sample deviation, min, linearly interpolated quartiles and max of every numeric column.
SELECT 'restaurants' AS table_name, 'restaurant_id' AS column_name, CAST(count(CAST(restaurant_id AS DOUBLE)) AS BIGINT) AS n, avg(CAST(restaurant_id AS DOUBLE)) AS mean, CASE WHEN count(CAST(restaurant_id AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(restaurant_id AS DOUBLE) - m.mu) * (CAST(restaurant_id AS DOUBLE) - m.mu)) / (count(CAST(restaurant_id AS DOUBLE)) - 1)) END AS std, min(CAST(restaurant_id AS DOUBLE)) AS min, quantile_cont(CAST(restaurant_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(restaurant_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(restaurant_id AS DOUBLE), 0.75) AS p75, max(CAST(restaurant_id AS DOUBLE)) AS max FROM restaurants, (SELECT avg(CAST(restaurant_id AS DOUBLE)) AS mu FROM restaurants) m
UNION ALL SELECT 'restaurants' AS table_name, 'avg_price_for_two' AS column_name, CAST(count(CAST(avg_price_for_two AS DOUBLE)) AS BIGINT) AS n, avg(CAST(avg_price_for_two AS DOUBLE)) AS mean, CASE WHEN count(CAST(avg_price_for_two AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(avg_price_for_two AS DOUBLE) - m.mu) * (CAST(avg_price_for_two AS DOUBLE) - m.mu)) / (count(CAST(avg_price_for_two AS DOUBLE)) - 1)) END AS std, min(CAST(avg_price_for_two AS DOUBLE)) AS min, quantile_cont(CAST(avg_price_for_two AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(avg_price_for_two AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(avg_price_for_two AS DOUBLE), 0.75) AS p75, max(CAST(avg_price_for_two AS DOUBLE)) AS max FROM restaurants, (SELECT avg(CAST(avg_price_for_two AS DOUBLE)) AS mu FROM restaurants) m
UNION ALL SELECT 'diners' AS table_name, 'customer_id' AS column_name, CAST(count(CAST(customer_id AS DOUBLE)) AS BIGINT) AS n, avg(CAST(customer_id AS DOUBLE)) AS mean, CASE WHEN count(CAST(customer_id AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(customer_id AS DOUBLE) - m.mu) * (CAST(customer_id AS DOUBLE) - m.mu)) / (count(CAST(customer_id AS DOUBLE)) - 1)) END AS std, min(CAST(customer_id AS DOUBLE)) AS min, quantile_cont(CAST(customer_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(customer_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(customer_id AS DOUBLE), 0.75) AS p75, max(CAST(customer_id AS DOUBLE)) AS max FROM diners, (SELECT avg(CAST(customer_id AS DOUBLE)) AS mu FROM diners) m
UNION ALL SELECT 'diners' AS table_name, 'age' AS column_name, CAST(count(CAST(age AS DOUBLE)) AS BIGINT) AS n, avg(CAST(age AS DOUBLE)) AS mean, CASE WHEN count(CAST(age AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(age AS DOUBLE) - m.mu) * (CAST(age AS DOUBLE) - m.mu)) / (count(CAST(age AS DOUBLE)) - 1)) END AS std, min(CAST(age AS DOUBLE)) AS min, quantile_cont(CAST(age AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(age AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(age AS DOUBLE), 0.75) AS p75, max(CAST(age AS DOUBLE)) AS max FROM diners, (SELECT avg(CAST(age AS DOUBLE)) AS mu FROM diners) m
UNION ALL SELECT 'food_orders' AS table_name, 'order_id' AS column_name, CAST(count(CAST(order_id AS DOUBLE)) AS BIGINT) AS n, avg(CAST(order_id AS DOUBLE)) AS mean, CASE WHEN count(CAST(order_id AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(order_id AS DOUBLE) - m.mu) * (CAST(order_id AS DOUBLE) - m.mu)) / (count(CAST(order_id AS DOUBLE)) - 1)) END AS std, min(CAST(order_id AS DOUBLE)) AS min, quantile_cont(CAST(order_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(order_id AS DOUBLE), 0.75) AS p75, max(CAST(order_id AS DOUBLE)) AS max FROM food_orders, (SELECT avg(CAST(order_id AS DOUBLE)) AS mu FROM food_orders) m
UNION ALL SELECT 'food_orders' AS table_name, 'customer_id' AS column_name, CAST(count(CAST(customer_id AS DOUBLE)) AS BIGINT) AS n, avg(CAST(customer_id AS DOUBLE)) AS mean, CASE WHEN count(CAST(customer_id AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(customer_id AS DOUBLE) - m.mu) * (CAST(customer_id AS DOUBLE) - m.mu)) / (count(CAST(customer_id AS DOUBLE)) - 1)) END AS std, min(CAST(customer_id AS DOUBLE)) AS min, quantile_cont(CAST(customer_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(customer_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(customer_id AS DOUBLE), 0.75) AS p75, max(CAST(customer_id AS DOUBLE)) AS max FROM food_orders, (SELECT avg(CAST(customer_id AS DOUBLE)) AS mu FROM food_orders) m
UNION ALL SELECT 'food_orders' AS table_name, 'restaurant_id' AS column_name, CAST(count(CAST(restaurant_id AS DOUBLE)) AS BIGINT) AS n, avg(CAST(restaurant_id AS DOUBLE)) AS mean, CASE WHEN count(CAST(restaurant_id AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(restaurant_id AS DOUBLE) - m.mu) * (CAST(restaurant_id AS DOUBLE) - m.mu)) / (count(CAST(restaurant_id AS DOUBLE)) - 1)) END AS std, min(CAST(restaurant_id AS DOUBLE)) AS min, quantile_cont(CAST(restaurant_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(restaurant_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(restaurant_id AS DOUBLE), 0.75) AS p75, max(CAST(restaurant_id AS DOUBLE)) AS max FROM food_orders, (SELECT avg(CAST(restaurant_id AS DOUBLE)) AS mu FROM food_orders) m
UNION ALL SELECT 'food_orders' AS table_name, 'total_amount' AS column_name, CAST(count(CAST(total_amount AS DOUBLE)) AS BIGINT) AS n, avg(CAST(total_amount AS DOUBLE)) AS mean, CASE WHEN count(CAST(total_amount AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(total_amount AS DOUBLE) - m.mu) * (CAST(total_amount AS DOUBLE) - m.mu)) / (count(CAST(total_amount AS DOUBLE)) - 1)) END AS std, min(CAST(total_amount AS DOUBLE)) AS min, quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(total_amount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS p75, max(CAST(total_amount AS DOUBLE)) AS max FROM food_orders, (SELECT avg(CAST(total_amount AS DOUBLE)) AS mu FROM food_orders) m
UNION ALL SELECT 'food_orders' AS table_name, 'discount_applied' AS column_name, CAST(count(CAST(discount_applied AS DOUBLE)) AS BIGINT) AS n, avg(CAST(discount_applied AS DOUBLE)) AS mean, CASE WHEN count(CAST(discount_applied AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(discount_applied AS DOUBLE) - m.mu) * (CAST(discount_applied AS DOUBLE) - m.mu)) / (count(CAST(discount_applied AS DOUBLE)) - 1)) END AS std, min(CAST(discount_applied AS DOUBLE)) AS min, quantile_cont(CAST(discount_applied AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(discount_applied AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(discount_applied AS DOUBLE), 0.75) AS p75, max(CAST(discount_applied AS DOUBLE)) AS max FROM food_orders, (SELECT avg(CAST(discount_applied AS DOUBLE)) AS mu FROM food_orders) m
UNION ALL SELECT 'food_orders' AS table_name, 'delivery_time_mins' AS column_name, CAST(count(CAST(delivery_time_mins AS DOUBLE)) AS BIGINT) AS n, avg(CAST(delivery_time_mins AS DOUBLE)) AS mean, CASE WHEN count(CAST(delivery_time_mins AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(delivery_time_mins AS DOUBLE) - m.mu) * (CAST(delivery_time_mins AS DOUBLE) - m.mu)) / (count(CAST(delivery_time_mins AS DOUBLE)) - 1)) END AS std, min(CAST(delivery_time_mins AS DOUBLE)) AS min, quantile_cont(CAST(delivery_time_mins AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(delivery_time_mins AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(delivery_time_mins AS DOUBLE), 0.75) AS p75, max(CAST(delivery_time_mins AS DOUBLE)) AS max FROM food_orders, (SELECT avg(CAST(delivery_time_mins AS DOUBLE)) AS mu FROM food_orders) m
UNION ALL SELECT 'reviews' AS table_name, 'order_id' AS column_name, CAST(count(CAST(order_id AS DOUBLE)) AS BIGINT) AS n, avg(CAST(order_id AS DOUBLE)) AS mean, CASE WHEN count(CAST(order_id AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(order_id AS DOUBLE) - m.mu) * (CAST(order_id AS DOUBLE) - m.mu)) / (count(CAST(order_id AS DOUBLE)) - 1)) END AS std, min(CAST(order_id AS DOUBLE)) AS min, quantile_cont(CAST(order_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(order_id AS DOUBLE), 0.75) AS p75, max(CAST(order_id AS DOUBLE)) AS max FROM reviews, (SELECT avg(CAST(order_id AS DOUBLE)) AS mu FROM reviews) m
UNION ALL SELECT 'reviews' AS table_name, 'restaurant_id' AS column_name, CAST(count(CAST(restaurant_id AS DOUBLE)) AS BIGINT) AS n, avg(CAST(restaurant_id AS DOUBLE)) AS mean, CASE WHEN count(CAST(restaurant_id AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(restaurant_id AS DOUBLE) - m.mu) * (CAST(restaurant_id AS DOUBLE) - m.mu)) / (count(CAST(restaurant_id AS DOUBLE)) - 1)) END AS std, min(CAST(restaurant_id AS DOUBLE)) AS min, quantile_cont(CAST(restaurant_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(restaurant_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(restaurant_id AS DOUBLE), 0.75) AS p75, max(CAST(restaurant_id AS DOUBLE)) AS max FROM reviews, (SELECT avg(CAST(restaurant_id AS DOUBLE)) AS mu FROM reviews) m
UNION ALL SELECT 'reviews' AS table_name, 'food_rating' AS column_name, CAST(count(CAST(food_rating AS DOUBLE)) AS BIGINT) AS n, avg(CAST(food_rating AS DOUBLE)) AS mean, CASE WHEN count(CAST(food_rating AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(food_rating AS DOUBLE) - m.mu) * (CAST(food_rating AS DOUBLE) - m.mu)) / (count(CAST(food_rating AS DOUBLE)) - 1)) END AS std, min(CAST(food_rating AS DOUBLE)) AS min, quantile_cont(CAST(food_rating AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(food_rating AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(food_rating AS DOUBLE), 0.75) AS p75, max(CAST(food_rating AS DOUBLE)) AS max FROM reviews, (SELECT avg(CAST(food_rating AS DOUBLE)) AS mu FROM reviews) m
UNION ALL SELECT 'reviews' AS table_name, 'delivery_rating' AS column_name, CAST(count(CAST(delivery_rating AS DOUBLE)) AS BIGINT) AS n, avg(CAST(delivery_rating AS DOUBLE)) AS mean, CASE WHEN count(CAST(delivery_rating AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(delivery_rating AS DOUBLE) - m.mu) * (CAST(delivery_rating AS DOUBLE) - m.mu)) / (count(CAST(delivery_rating AS DOUBLE)) - 1)) END AS std, min(CAST(delivery_rating AS DOUBLE)) AS min, quantile_cont(CAST(delivery_rating AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(delivery_rating AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(delivery_rating AS DOUBLE), 0.75) AS p75, max(CAST(delivery_rating AS DOUBLE)) AS max FROM reviews, (SELECT avg(CAST(delivery_rating AS DOUBLE)) AS mu FROM reviews) m
UNION ALL SELECT 'reviews' AS table_name, 'overall_rating' AS column_name, CAST(count(CAST(overall_rating AS DOUBLE)) AS BIGINT) AS n, avg(CAST(overall_rating AS DOUBLE)) AS mean, CASE WHEN count(CAST(overall_rating AS DOUBLE)) >= 2 THEN sqrt(sum((CAST(overall_rating AS DOUBLE) - m.mu) * (CAST(overall_rating AS DOUBLE) - m.mu)) / (count(CAST(overall_rating AS DOUBLE)) - 1)) END AS std, min(CAST(overall_rating AS DOUBLE)) AS min, quantile_cont(CAST(overall_rating AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(overall_rating AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(overall_rating AS DOUBLE), 0.75) AS p75, max(CAST(overall_rating AS DOUBLE)) AS max FROM reviews, (SELECT avg(CAST(overall_rating AS DOUBLE)) AS mu FROM reviews) m
