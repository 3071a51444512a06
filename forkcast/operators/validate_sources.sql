-- Offending source rows per (table, row key, reason), copies adding up.
WITH valid_dates AS (
  SELECT order_id, order_date,
         order_date IS NOT NULL AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL AS ok
  FROM food_orders
),
flagged AS (
  SELECT 'restaurants' AS table_name, restaurant_id AS row_key, 'repeated_key' AS reason FROM restaurants
  WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants GROUP BY restaurant_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'restaurants', restaurant_id, 'missing_training_field' FROM restaurants
  WHERE cuisine_type IS NULL OR restaurant_type IS NULL OR avg_price_for_two IS NULL
     OR has_online_ordering IS NULL OR has_table_booking IS NULL
  UNION ALL
  SELECT 'diners', customer_id, 'repeated_key' FROM diners
  WHERE customer_id IN (SELECT customer_id FROM diners GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'food_orders', order_id, 'repeated_key' FROM food_orders
  WHERE order_id IN (SELECT order_id FROM food_orders GROUP BY order_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'food_orders', order_id, 'unknown_customer' FROM food_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM diners WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'food_orders', order_id, 'missing_restaurant' FROM food_orders WHERE restaurant_id IS NULL
  UNION ALL
  SELECT 'food_orders', order_id, 'unknown_restaurant' FROM food_orders
  WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL)
  UNION ALL
  SELECT 'food_orders', order_id, 'bad_date' FROM valid_dates WHERE NOT ok
  UNION ALL
  SELECT 'reviews', order_id, 'unknown_restaurant' FROM reviews
  WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL)
  UNION ALL
  SELECT 'reviews', order_id, 'unknown_order' FROM reviews
  WHERE order_id NOT IN (SELECT order_id FROM food_orders WHERE order_id IS NOT NULL)
)
SELECT table_name, CAST(row_key AS BIGINT) AS row_key, reason, CAST(count(*) AS BIGINT) AS n
FROM flagged GROUP BY table_name, row_key, reason
