-- Per (area, cuisine_type) market: supply, demand, both min-max scaled, and the gap.
WITH @master_ctes@
SELECT area, cuisine_type, competition_density, cuisine_popularity_score, popularity_norm, competition_norm,
       popularity_norm - competition_norm AS demand_supply_gap
FROM markets
