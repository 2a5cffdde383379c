-- Active stores, lines, net revenue and exact half-up mean line value per store type.
WITH g AS (
  SELECT s.store_type,
         COUNT(DISTINCT f.store_id) AS stores,
         COUNT(*) AS lines,
         SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
             * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))) AS n,
         COUNT(f.unit_price) AS c
  FROM fact_sales f
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  LEFT JOIN dim_store s ON f.store_id = s.store_id
  GROUP BY s.store_type
), i AS (SELECT *, CAST(abs(n) * 1000000 AS HUGEINT) AS a, CAST(c AS HUGEINT) * 1000000 AS b FROM g)
SELECT store_type,
       CAST(stores AS BIGINT) AS stores_with_sales,
       CAST(lines AS BIGINT) AS transaction_lines,
       CAST(ROUND(n, 2) AS DOUBLE) AS total_net_revenue,
       CASE WHEN n IS NULL OR b = 0 THEN NULL ELSE sign(n) * ((2 * a * 100 + b) // (2 * b)) / 100 END AS avg_line_value
FROM i
ORDER BY total_net_revenue DESC NULLS LAST, store_type NULLS LAST
