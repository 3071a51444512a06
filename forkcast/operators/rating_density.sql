-- Gaussian kernel density of overall rating at 200 points, Scott's bandwidth.
WITH v AS (SELECT overall_rating AS x FROM reviews WHERE overall_rating IS NOT NULL),
s AS (
  SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
  FROM v HAVING count(*) >= 2 AND max(x) > min(x)
),
p AS (SELECT CAST(i AS INT) AS point, lo + i * ((hi - lo) / 199) AS px FROM s, range(200) t(i)),
d AS (
  SELECT p.point, p.px, sum(exp(-0.5 * ((p.px - v.x) / s.h) * ((p.px - v.x) / s.h))) / (s.n * s.h * sqrt(2 * pi())) AS density
  FROM p, v, s GROUP BY p.point, p.px, s.n, s.h
)
SELECT d.point, d.px AS x, d.density, d.density * s.n * (s.hi - s.lo) / 20 AS scaled FROM d, s
