WITH d AS (
  SELECT DISTINCT o.customer_id, r.area, r.cuisine_type
  FROM food_orders o JOIN restaurants r ON r.restaurant_id = o.restaurant_id
  WHERE o.order_status = 'Delivered' AND o.customer_id IS NOT NULL
),
here AS (SELECT DISTINCT customer_id, area FROM d),
sizes AS (SELECT area, count(*) AS n_diners FROM here GROUP BY area),
wanted AS (
  SELECT h.area, e.cuisine_type, count(DISTINCT h.customer_id) AS n_elsewhere
  FROM here h JOIN d e ON e.customer_id = h.customer_id AND e.area <> h.area AND e.cuisine_type IS NOT NULL
  WHERE NOT EXISTS (SELECT 1 FROM d x WHERE x.customer_id = h.customer_id AND x.area = h.area AND x.cuisine_type = e.cuisine_type)
  GROUP BY h.area, e.cuisine_type
)
SELECT w.area, w.cuisine_type, s.n_diners, w.n_elsewhere, 100.0 * w.n_elsewhere / s.n_diners AS pct_elsewhere,
       (SELECT count(*) FROM restaurants r WHERE r.area = w.area AND r.cuisine_type = w.cuisine_type) AS n_restaurants
FROM wanted w JOIN sizes s ON s.area = w.area
