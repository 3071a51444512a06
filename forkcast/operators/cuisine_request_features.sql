-- Cuisine requests with known city and area: codes, budget as price and the area's mean market context.
WITH @master_ctes@,
per_area AS (
  SELECT area, avg(competition_density) AS cd, avg(cuisine_popularity_score) AS cp,
         avg(demand_supply_gap) AS dg, avg(avg_order_value) AS av
  FROM master WHERE area IS NOT NULL GROUP BY area
),
overall AS (
  SELECT avg(competition_density) AS cd, avg(cuisine_popularity_score) AS cp,
         avg(demand_supply_gap) AS dg, avg(avg_order_value) AS av
  FROM master
)
SELECT q.request_id, dc.code AS city_encoded, da.code AS area_encoded, q.budget AS avg_price_for_two,
       CASE WHEN pa.area IS NOT NULL THEN pa.cd ELSE o.cd END AS competition_density,
       CASE WHEN pa.area IS NOT NULL THEN pa.cp ELSE o.cp END AS cuisine_popularity_score,
       CASE WHEN pa.area IS NOT NULL THEN pa.dg ELSE o.dg END AS demand_supply_gap,
       CASE WHEN pa.area IS NOT NULL THEN pa.av ELSE o.av END AS avg_order_value
FROM cuisine_requests q
JOIN dictionaries dc ON dc.column_name = 'city' AND dc.label = q.city
JOIN dictionaries da ON da.column_name = 'area' AND da.label = q.area
LEFT JOIN per_area pa ON pa.area = q.area
CROSS JOIN overall o
