-- The ten most common non-null cuisines, ties by label.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, cuisine_type) AS INT) AS rank, cuisine_type, CAST(count(*) AS BIGINT) AS n
  FROM restaurants WHERE cuisine_type IS NOT NULL GROUP BY cuisine_type
) t WHERE rank <= 10
