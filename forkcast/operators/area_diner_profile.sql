WITH guests AS (
  SELECT r.area, d.customer_id, any_value(d.age) AS age, any_value(d.is_premium_user) AS premium, count(DISTINCT o.order_id) AS orders
  FROM food_orders o JOIN restaurants r ON r.restaurant_id = o.restaurant_id JOIN diners d ON d.customer_id = o.customer_id
  WHERE o.order_status = 'Delivered'
  GROUP BY r.area, d.customer_id
)
SELECT area, count(*) AS n_diners, CAST(median(age) AS DOUBLE) AS median_age,
       100.0 * count(*) FILTER (premium) / count(*) AS pct_premium, 100.0 * count(*) FILTER (orders > 1) / count(*) AS pct_returning
FROM guests GROUP BY area
