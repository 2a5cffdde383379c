-- Costed products whose exact margin over all their lines is below zero.
WITH l AS (
  SELECT d.product_id, d.category, d.brand,
         f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
           * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0)) AS net,
         f.quantity * CAST(d.unit_cost AS DECIMAL(12,2)) AS cost
  FROM fact_sales f
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  JOIN dim_product d ON f.product_id = d.product_id
  WHERE d.unit_cost IS NOT NULL
), g AS (
  SELECT product_id, category, brand, COUNT(*) AS lines, SUM(net) AS n, SUM(net - cost) AS m
  FROM l GROUP BY product_id, category, brand
)
SELECT product_id, category, brand,
       CAST(lines AS BIGINT) AS transaction_lines,
       CAST(ROUND(n, 2) AS DOUBLE) AS total_net_revenue,
       CAST(ROUND(m, 2) AS DOUBLE) AS gross_margin
FROM g WHERE m < 0
ORDER BY gross_margin, product_id
