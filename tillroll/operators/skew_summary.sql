-- Largest, lower-median and smallest store group, hot share and max/median ratio.
WITH c AS (SELECT store_id, COUNT(*) AS n FROM fact_sales GROUP BY store_id),
g AS (
  SELECT MAX(n) AS mx, quantile_disc(n, 0.5) AS md, MIN(n) AS mn, COUNT(*) AS k, SUM(n) AS t FROM c
)
SELECT CAST(mx AS BIGINT) AS max_rows, CAST(md AS BIGINT) AS median_rows, CAST(mn AS BIGINT) AS min_rows,
       CAST(k AS BIGINT) AS num_distinct_stores,
       ((2 * CAST(mx AS HUGEINT) * 100 * 100 + t) // (2 * t)) / 100 AS hot_key_share_pct,
       ((2 * CAST(mx AS HUGEINT) * 10 + md) // (2 * md)) / 10 AS max_to_median_ratio
FROM g
