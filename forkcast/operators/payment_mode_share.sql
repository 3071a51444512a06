-- Count and percentage of orders per non-null payment mode.
SELECT payment_mode, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM food_orders WHERE payment_mode IS NOT NULL GROUP BY payment_mode
