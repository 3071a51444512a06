-- Twenty equal-width bins of overall rating over its observed range.
WITH v AS (SELECT overall_rating AS x FROM reviews WHERE overall_rating IS NOT NULL),
b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v HAVING count(*) > 0
),
c AS (SELECT CAST(least(floor((x - lo) * 20 / (hi - lo)), 19) AS INT) AS bin, count(*) AS n FROM v, b GROUP BY 1),
g AS (SELECT CAST(i AS INT) AS bin, lo, hi FROM b, range(20) t(i))
SELECT g.bin, lo + g.bin * ((hi - lo) / 20) AS bin_lo, lo + (g.bin + 1) * ((hi - lo) / 20) AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON c.bin = g.bin
