-- Every area label with every cuisine label: floored mean competition, mean gap, tier and sample dishes.
WITH @master_ctes@,
pairs AS (
  SELECT a.label AS area, c.label AS cuisine_type
  FROM dictionaries a, dictionaries c
  WHERE a.column_name = 'area' AND c.column_name = 'cuisine_type'
),
per_market AS (
  SELECT area, cuisine_type, avg(competition_density) AS comp, avg(demand_supply_gap) AS gap
  FROM master WHERE area IS NOT NULL AND cuisine_type IS NOT NULL GROUP BY area, cuisine_type
)
SELECT p.area, p.cuisine_type,
       CAST(coalesce(floor(m.comp), 0) AS BIGINT) AS competition,
       coalesce(m.gap, 0.0) AS gap,
       CASE WHEN coalesce(m.gap, 0.0) > 0.1 THEN 'High Demand, Low Competition'
            WHEN coalesce(m.gap, 0.0) > 0 THEN 'Moderate Opportunity' ELSE 'Saturated Market' END AS tier,
       coalesce(d.dishes, 'Various dishes') AS dishes
FROM pairs p
LEFT JOIN per_market m ON m.area = p.area AND m.cuisine_type = p.cuisine_type
LEFT JOIN dish_catalog d ON d.cuisine_type = p.cuisine_type
