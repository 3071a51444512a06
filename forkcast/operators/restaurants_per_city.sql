-- Restaurants per non-null city.
SELECT city, CAST(count(*) AS BIGINT) AS n FROM restaurants WHERE city IS NOT NULL GROUP BY city
