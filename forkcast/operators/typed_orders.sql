-- Orders with missing-value tokens as null and the order date parsed.
WITH cleaned AS (
  SELECT order_id, customer_id, restaurant_id,
         CASE WHEN order_date IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A') THEN NULL ELSE order_date END AS order_date,
         CASE WHEN order_time_slot IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A') THEN NULL ELSE order_time_slot END AS order_time_slot,
         CASE WHEN order_status IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A') THEN NULL ELSE order_status END AS order_status,
         CASE WHEN payment_mode IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A') THEN NULL ELSE payment_mode END AS payment_mode,
         total_amount, discount_applied, delivery_time_mins
  FROM food_orders
)
SELECT order_id, customer_id, restaurant_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
       order_time_slot, order_status, payment_mode, total_amount, discount_applied, delivery_time_mins
FROM cleaned
