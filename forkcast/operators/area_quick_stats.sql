-- Per area over master rows: counts, means, delivered orders and their display texts.
WITH @master_ctes@,
per_area AS (
  SELECT area, CAST(count(*) AS BIGINT) AS n_restaurants, avg(avg_rating) AS avg_rating,
         avg(avg_order_value) AS avg_order_value, CAST(sum(total_orders) AS BIGINT) AS total_orders
  FROM master WHERE area IS NOT NULL GROUP BY area
)
SELECT area, n_restaurants, avg_rating, avg_order_value, total_orders,
       format('{:.1f}', avg_rating) AS rating_text,
       '₹' || format('{:.0f}', avg_order_value) AS value_text,
       format('{:,}', total_orders) AS orders_text
FROM per_area
