-- Orders per calendar month of the parsed order date.
WITH dated AS (
  SELECT CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS d
  FROM food_orders WHERE order_date IS NOT NULL AND order_date NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A')
)
SELECT strftime(d, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS n FROM dated GROUP BY 1
