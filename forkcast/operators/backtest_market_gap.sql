WITH dated AS (
  SELECT order_id, restaurant_id, order_status, CAST(order_date AS DATE) AS day FROM food_orders
  WHERE order_date IS NOT NULL AND order_date NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A')
),
past AS (SELECT * FROM dated WHERE day < DATE '2023-01-01'),
rated AS (
  SELECT restaurant_id, avg(overall_rating) AS rating FROM reviews
  WHERE order_id IN (SELECT order_id FROM past) GROUP BY restaurant_id
),
sold AS (SELECT restaurant_id, count(*) AS n FROM past WHERE order_status = 'Delivered' GROUP BY restaurant_id),
m AS (
  SELECT r.area, r.cuisine_type, count(*) AS density, avg(coalesce(s.n, 0) * coalesce(g.rating, 0)) AS score
  FROM restaurants r LEFT JOIN sold s ON s.restaurant_id = r.restaurant_id LEFT JOIN rated g ON g.restaurant_id = r.restaurant_id
  WHERE r.area IS NOT NULL AND r.cuisine_type IS NOT NULL GROUP BY r.area, r.cuisine_type
),
gaps AS (
  SELECT area, cuisine_type,
         coalesce((score - min(score) OVER ()) / nullif(max(score) OVER () - min(score) OVER (), 0), 0)
         - coalesce(CAST(density - min(density) OVER () AS DOUBLE) / nullif(max(density) OVER () - min(density) OVER (), 0), 0) AS gap_before
  FROM m
),
years AS (
  SELECT r.area, r.cuisine_type,
         count(*) FILTER (d.day >= DATE '2022-01-01' AND d.day < DATE '2023-01-01') AS orders_before,
         count(*) FILTER (d.day >= DATE '2023-01-01' AND d.day < DATE '2024-01-01') AS orders_after
  FROM dated d JOIN restaurants r ON r.restaurant_id = d.restaurant_id WHERE d.order_status = 'Delivered'
  GROUP BY r.area, r.cuisine_type
),
found AS (
  SELECT g.area, g.cuisine_type, g.gap_before,
         CASE WHEN g.gap_before > 0.1 THEN 'High Demand, Low Competition' WHEN g.gap_before > 0 THEN 'Moderate Opportunity' ELSE 'Saturated Market' END AS tier,
         coalesce(y.orders_before, 0) AS orders_before, coalesce(y.orders_after, 0) AS orders_after
  FROM gaps g LEFT JOIN years y ON y.area = g.area AND y.cuisine_type = g.cuisine_type
)
SELECT *, CAST(orders_after AS DOUBLE) / nullif(orders_before, 0) AS growth,
       CAST(sum(orders_after) OVER (PARTITION BY tier) AS DOUBLE) / nullif(sum(orders_before) OVER (PARTITION BY tier), 0) AS tier_growth
FROM found
