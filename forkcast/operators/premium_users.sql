-- Premium diners against all diners.
SELECT CAST(count(*) FILTER (WHERE is_premium_user) AS BIGINT) AS n_premium,
       CAST(count(*) AS BIGINT) AS n_total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_premium_user) / count(*) END AS pct_premium
FROM diners
