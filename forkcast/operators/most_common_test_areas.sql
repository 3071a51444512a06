-- The ten most frequent true area codes among the hold-out rows.
WITH @master_ctes@,
eligible AS (
  SELECT restaurant_id, area_encoded, md5('42:' || CAST(restaurant_id AS VARCHAR)) AS h
  FROM master
  WHERE city IS NOT NULL AND area IS NOT NULL AND cuisine_type IS NOT NULL AND restaurant_type IS NOT NULL
    AND avg_price_for_two IS NOT NULL AND has_online_ordering IS NOT NULL AND has_table_booking IS NOT NULL
    AND avg_order_value IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (ORDER BY h, restaurant_id) AS r, count(*) OVER () AS n FROM eligible),
test AS (SELECT area_encoded FROM ranked WHERE r <= (n + 4) // 5),
counts AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, area_encoded) AS INT) AS rank, area_encoded AS area_code,
         CAST(count(*) AS BIGINT) AS n
  FROM test GROUP BY area_encoded
)
SELECT c.rank, c.area_code, d.label AS area, c.n
FROM counts c JOIN dictionaries d ON d.column_name = 'area' AND d.code = c.area_code
WHERE c.rank <= 10
