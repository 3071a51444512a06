-- Orders per exact non-null status text.
SELECT order_status, CAST(count(*) AS BIGINT) AS n FROM food_orders WHERE order_status IS NOT NULL GROUP BY order_status
