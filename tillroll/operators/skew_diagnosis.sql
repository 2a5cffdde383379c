-- Skew summary, top key and remedy for each foreign key column of the fact.
WITH p AS (
  SELECT 'store_id' AS key_column, store_id AS k FROM fact_sales
  UNION ALL SELECT 'product_id', product_id FROM fact_sales
  UNION ALL SELECT 'customer_id', customer_id FROM fact_sales
  UNION ALL SELECT 'promotion_id', promotion_id FROM fact_sales
), c AS (SELECT key_column, k, COUNT(*) AS n FROM p GROUP BY key_column, k),
g AS (
  SELECT key_column, MAX(n) AS mx, quantile_disc(n, 0.5) AS md, MIN(n) AS mn, COUNT(*) AS cnt, SUM(n) AS t
  FROM c GROUP BY key_column
), t AS (
  SELECT key_column, k AS top_key FROM (
    SELECT key_column, k, ROW_NUMBER() OVER (PARTITION BY key_column ORDER BY n DESC, k NULLS LAST) AS rn FROM c
  ) WHERE rn = 1
), r AS (
  SELECT g.key_column, mx, md, mn, cnt,
         ((2 * CAST(mx AS HUGEINT) * 100 * 100 + t) // (2 * t)) / 100 AS share,
         ((2 * CAST(mx AS HUGEINT) * 10 + md) // (2 * md)) / 10 AS ratio,
         t.top_key
  FROM g JOIN t ON g.key_column = t.key_column
)
SELECT key_column, CAST(mx AS BIGINT) AS max_rows, CAST(md AS BIGINT) AS median_rows, CAST(mn AS BIGINT) AS min_rows,
       CAST(cnt AS BIGINT) AS num_groups, share AS hot_key_share_pct, ratio AS max_to_median_ratio, top_key,
       CASE WHEN ratio < 5 THEN 'NONE' WHEN share > 80 THEN 'SPLIT' WHEN ratio > 50 THEN 'SALT' ELSE 'AQE' END
         AS recommended_tier
FROM r ORDER BY key_column
