-- Location requests with known cuisine and type: codes, price, flags and the cuisine's mean market context.
WITH @master_ctes@,
per_cuisine AS (
  SELECT cuisine_type, avg(competition_density) AS cd, avg(cuisine_popularity_score) AS cp,
         avg(demand_supply_gap) AS dg, avg(avg_order_value) AS av
  FROM master WHERE cuisine_type IS NOT NULL GROUP BY cuisine_type
),
overall AS (
  SELECT avg(competition_density) AS cd, avg(cuisine_popularity_score) AS cp,
         avg(demand_supply_gap) AS dg, avg(avg_order_value) AS av
  FROM master
)
SELECT q.request_id, dc.code AS cuisine_encoded, dt.code AS type_encoded, q.avg_price_for_two,
       CASE WHEN q.online_ordering = 'Yes' THEN 1 ELSE 0 END AS has_online_ordering,
       CASE WHEN q.table_booking = 'Yes' THEN 1 ELSE 0 END AS has_table_booking,
       CASE WHEN pc.cuisine_type IS NOT NULL THEN pc.cd ELSE o.cd END AS competition_density,
       CASE WHEN pc.cuisine_type IS NOT NULL THEN pc.cp ELSE o.cp END AS cuisine_popularity_score,
       CASE WHEN pc.cuisine_type IS NOT NULL THEN pc.dg ELSE o.dg END AS demand_supply_gap,
       CASE WHEN pc.cuisine_type IS NOT NULL THEN pc.av ELSE o.av END AS avg_order_value
FROM location_requests q
JOIN dictionaries dc ON dc.column_name = 'cuisine_type' AND dc.label = q.cuisine_type
JOIN dictionaries dt ON dt.column_name = 'restaurant_type' AND dt.label = q.restaurant_type
LEFT JOIN per_cuisine pc ON pc.cuisine_type = q.cuisine_type
CROSS JOIN overall o
