-- Per area name over master rows: first city by id, mean rating, floored mean competition, mean gap, tier.
WITH @master_ctes@,
per_area AS (
  SELECT area, arg_min(city, restaurant_id) AS area_city,
         coalesce(avg(avg_rating), 0.0) AS avg_rating,
         CAST(coalesce(floor(avg(competition_density)), 0) AS BIGINT) AS competition,
         coalesce(avg(demand_supply_gap), 0.0) AS gap
  FROM master WHERE area IS NOT NULL GROUP BY area
)
SELECT area, area_city, avg_rating, competition, gap,
       CASE WHEN gap > 0.1 THEN 'Strong Opportunity' WHEN gap > 0 THEN 'Moderate Opportunity' ELSE 'High Competition' END AS tier
FROM per_area
