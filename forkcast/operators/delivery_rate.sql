-- Share of order rows whose status is exactly 'Delivered'.
SELECT CAST(count(*) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE order_status = 'Delivered') AS BIGINT) AS n_delivered,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_status = 'Delivered') / count(*) END AS pct_delivered
FROM food_orders
