-- Eligible master rows; the ceil(0.2 n) smallest md5('42:' || id) are the test rows.
WITH @master_ctes@,
eligible AS (
  SELECT restaurant_id, area_encoded, cuisine_encoded, md5('42:' || CAST(restaurant_id AS VARCHAR)) AS h
  FROM master
  WHERE city IS NOT NULL AND area IS NOT NULL AND cuisine_type IS NOT NULL AND restaurant_type IS NOT NULL
    AND avg_price_for_two IS NOT NULL AND has_online_ordering IS NOT NULL AND has_table_booking IS NOT NULL
    AND avg_order_value IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY h, restaurant_id) AS r, count(*) OVER () AS n FROM eligible
)
SELECT restaurant_id, r <= (n + 4) // 5 AS is_test, area_encoded, cuisine_encoded FROM ranked
