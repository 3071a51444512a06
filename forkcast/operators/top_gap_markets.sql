-- The ten markets with the widest demand-supply gap.
WITH @master_ctes@
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY popularity_norm - competition_norm DESC, area, cuisine_type) AS INT) AS rank,
         area, cuisine_type, competition_density AS n_restaurants, cuisine_popularity_score,
         popularity_norm - competition_norm AS demand_supply_gap
  FROM markets
) t WHERE rank <= 10
