-- Each subset of the three columns grouped on its own.
WITH d AS (
  SELECT r.city, r.area, r.cuisine_type, o.customer_id, o.total_amount
  FROM food_orders o JOIN restaurants r ON r.restaurant_id = o.restaurant_id WHERE o.order_status = 'Delivered'
)
SELECT 'total' AS level, NULL AS city, NULL AS area, NULL AS cuisine_type, count(*) AS n_orders, count(DISTINCT customer_id) AS n_diners, sum(total_amount) AS order_value FROM d HAVING count(*) > 0
UNION ALL SELECT 'city', city, NULL, NULL, count(*), count(DISTINCT customer_id), sum(total_amount) FROM d GROUP BY city
UNION ALL SELECT 'area', NULL, area, NULL, count(*), count(DISTINCT customer_id), sum(total_amount) FROM d GROUP BY area
UNION ALL SELECT 'cuisine_type', NULL, NULL, cuisine_type, count(*), count(DISTINCT customer_id), sum(total_amount) FROM d GROUP BY cuisine_type
UNION ALL SELECT 'city+area', city, area, NULL, count(*), count(DISTINCT customer_id), sum(total_amount) FROM d GROUP BY city, area
UNION ALL SELECT 'city+cuisine_type', city, NULL, cuisine_type, count(*), count(DISTINCT customer_id), sum(total_amount) FROM d GROUP BY city, cuisine_type
UNION ALL SELECT 'area+cuisine_type', NULL, area, cuisine_type, count(*), count(DISTINCT customer_id), sum(total_amount) FROM d GROUP BY area, cuisine_type
UNION ALL SELECT 'city+area+cuisine_type', city, area, cuisine_type, count(*), count(DISTINCT customer_id), sum(total_amount) FROM d GROUP BY city, area, cuisine_type
