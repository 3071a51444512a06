-- The ten areas with the most orders of any status.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, r.area) AS INT) AS rank, r.area, CAST(count(*) AS BIGINT) AS n
  FROM food_orders o JOIN restaurants r ON r.restaurant_id = o.restaurant_id
  GROUP BY r.area
) t WHERE rank <= 10
