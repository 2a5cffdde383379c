-- Remedy for store skew in a join, from the rounded ratio and share.
WITH c AS (SELECT store_id, COUNT(*) AS n FROM fact_sales GROUP BY store_id),
g AS (SELECT MAX(n) AS mx, quantile_disc(n, 0.5) AS md, SUM(n) AS t FROM c),
r AS (
  SELECT ((2 * CAST(mx AS HUGEINT) * 10 + md) // (2 * md)) / 10 AS max_to_median_ratio,
         ((2 * CAST(mx AS HUGEINT) * 100 * 100 + t) // (2 * t)) / 100 AS hot_key_share_pct
  FROM g
)
SELECT max_to_median_ratio, hot_key_share_pct,
       CASE WHEN max_to_median_ratio < 5 THEN 'NONE' WHEN hot_key_share_pct > 80 THEN 'SPLIT'
            WHEN max_to_median_ratio > 50 THEN 'SALT' ELSE 'AQE' END AS recommended_tier
FROM r
