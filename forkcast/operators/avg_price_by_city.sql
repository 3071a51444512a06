-- Mean price for two per city.
SELECT city, avg(avg_price_for_two) AS avg_price FROM restaurants WHERE city IS NOT NULL GROUP BY city
