WITH d AS (
  SELECT DISTINCT o.restaurant_id, o.customer_id FROM food_orders o
  WHERE o.order_status = 'Delivered' AND o.customer_id IS NOT NULL
),
sizes AS (SELECT restaurant_id, count(*) AS n_diners FROM d GROUP BY restaurant_id),
pairs AS (
  SELECT a.restaurant_id, b.restaurant_id AS competitor_id, count(*) AS n_shared
  FROM d a JOIN d b ON a.customer_id = b.customer_id AND a.restaurant_id <> b.restaurant_id
  JOIN restaurants r ON r.restaurant_id = a.restaurant_id
  JOIN restaurants s ON s.restaurant_id = b.restaurant_id AND s.area = r.area AND s.cuisine_type = r.cuisine_type
  GROUP BY a.restaurant_id, b.restaurant_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY n_shared DESC, competitor_id) AS rank FROM pairs)
SELECT k.restaurant_id, CAST(k.rank AS INT) AS rank, k.competitor_id, k.n_shared, s.n_diners, 100.0 * k.n_shared / s.n_diners AS pct_shared
FROM ranked k JOIN sizes s ON s.restaurant_id = k.restaurant_id WHERE k.rank <= 5
