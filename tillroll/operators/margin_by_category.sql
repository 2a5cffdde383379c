-- Net revenue, gross margin and exact half-up margin ratio per category.
WITH l AS (
  SELECT d.category,
         f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
           * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0)) AS net,
         f.quantity * CAST(d.unit_cost AS DECIMAL(12,2)) AS cost
  FROM fact_sales f
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  LEFT JOIN dim_product d ON f.product_id = d.product_id
), g AS (
  SELECT category, SUM(net) AS n, SUM(net - cost) AS m FROM l GROUP BY category
), i AS (
  SELECT category, n, m,
         CAST(abs(m) * 1000000 AS HUGEINT) AS a, CAST(abs(n) * 1000000 AS HUGEINT) AS b
  FROM g
)
SELECT category,
       CAST(ROUND(n, 2) AS DOUBLE) AS total_net_revenue,
       CAST(ROUND(m, 2) AS DOUBLE) AS gross_margin,
       CASE WHEN n IS NULL OR m IS NULL OR b = 0 THEN NULL
            ELSE sign(m) * sign(n) * ((2 * a * 10000 + b) // (2 * b)) / 10000 END AS gross_margin_pct
FROM i
ORDER BY gross_margin DESC NULLS LAST, category NULLS LAST
