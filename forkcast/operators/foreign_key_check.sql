-- Child rows whose non-null key exists in the parent table.
SELECT 'orders_customers' AS relation,
       CAST(count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM diners WHERE customer_id IS NOT NULL)) AS BIGINT) AS n_valid,
       CAST(count(*) AS BIGINT) AS n_total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM diners WHERE customer_id IS NOT NULL)) / count(*) END AS pct_valid
FROM food_orders
UNION ALL
SELECT 'orders_restaurants',
       CAST(count(*) FILTER (WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL)) AS BIGINT),
       CAST(count(*) AS BIGINT),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL)) / count(*) END
FROM food_orders
UNION ALL
SELECT 'reviews_orders',
       CAST(count(*) FILTER (WHERE order_id IN (SELECT order_id FROM food_orders WHERE order_id IS NOT NULL)) AS BIGINT),
       CAST(count(*) AS BIGINT),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_id IN (SELECT order_id FROM food_orders WHERE order_id IS NOT NULL)) / count(*) END
FROM reviews
