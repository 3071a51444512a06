ratings AS (
  SELECT restaurant_id, avg(overall_rating) AS avg_rating
  FROM reviews WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
),
delivered_counts AS (
  SELECT restaurant_id, count(*) AS total_orders
  FROM food_orders WHERE order_status = 'Delivered' AND restaurant_id IS NOT NULL GROUP BY restaurant_id
),
base AS (
  SELECT r.*, coalesce(g.avg_rating, 0.0) AS avg_rating, CAST(coalesce(c.total_orders, 0) AS BIGINT) AS total_orders
  FROM restaurants r
  LEFT JOIN ratings g ON g.restaurant_id = r.restaurant_id
  LEFT JOIN delivered_counts c ON c.restaurant_id = r.restaurant_id
),
markets_raw AS (
  SELECT area, cuisine_type, CAST(count(*) AS BIGINT) AS competition_density,
         avg(total_orders * avg_rating) AS cuisine_popularity_score
  FROM base WHERE area IS NOT NULL AND cuisine_type IS NOT NULL GROUP BY area, cuisine_type
),
market_bounds AS (
  SELECT min(cuisine_popularity_score) AS plo, max(cuisine_popularity_score) AS phi,
         min(competition_density) AS clo, max(competition_density) AS chi
  FROM markets_raw
),
markets AS (
  SELECT area, cuisine_type, competition_density, cuisine_popularity_score,
         CASE WHEN phi = plo THEN 0.0 ELSE (cuisine_popularity_score - plo) / (phi - plo) END AS popularity_norm,
         CASE WHEN chi = clo THEN 0.0 ELSE CAST(competition_density - clo AS DOUBLE) / (chi - clo) END AS competition_norm
  FROM markets_raw, market_bounds
),
area_values AS (
  SELECT r.area, avg(o.total_amount) AS avg_order_value
  FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
  WHERE o.order_status = 'Delivered'
  GROUP BY r.area
),
joined AS (
  SELECT b.*, m.competition_density, m.cuisine_popularity_score, m.popularity_norm, m.competition_norm,
         m.popularity_norm - m.competition_norm AS demand_supply_gap, a.avg_order_value AS area_value
  FROM base b
  LEFT JOIN markets m ON m.area = b.area AND m.cuisine_type = b.cuisine_type
  LEFT JOIN area_values a ON a.area = b.area
),
value_fill AS (SELECT avg(area_value) AS fill FROM joined),
dictionaries AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INT) AS code, label
  FROM (
    SELECT DISTINCT 'city' AS column_name, city AS label FROM restaurants WHERE city IS NOT NULL
    UNION ALL SELECT DISTINCT 'area', area FROM restaurants WHERE area IS NOT NULL
    UNION ALL SELECT DISTINCT 'cuisine_type', cuisine_type FROM restaurants WHERE cuisine_type IS NOT NULL
    UNION ALL SELECT DISTINCT 'restaurant_type', restaurant_type FROM restaurants WHERE restaurant_type IS NOT NULL
  ) d
),
master AS (
  SELECT j.restaurant_id, j.restaurant_name, j.city, j.area, j.cuisine_type, j.restaurant_type, j.avg_price_for_two,
         CAST(j.has_online_ordering AS INT) AS has_online_ordering,
         CAST(j.has_table_booking AS INT) AS has_table_booking,
         CAST(j.is_active AS INT) AS is_active,
         j.avg_rating, j.total_orders, j.competition_density, j.cuisine_popularity_score,
         j.popularity_norm, j.competition_norm, j.demand_supply_gap,
         coalesce(j.area_value, value_fill.fill) AS avg_order_value,
         dc.code AS city_encoded, da.code AS area_encoded, du.code AS cuisine_encoded, dt.code AS type_encoded
  FROM joined j CROSS JOIN value_fill
  LEFT JOIN dictionaries dc ON dc.column_name = 'city' AND dc.label = j.city
  LEFT JOIN dictionaries da ON da.column_name = 'area' AND da.label = j.area
  LEFT JOIN dictionaries du ON du.column_name = 'cuisine_type' AND du.label = j.cuisine_type
  LEFT JOIN dictionaries dt ON dt.column_name = 'restaurant_type' AND dt.label = j.restaurant_type
)
