-- Three brands with the highest exact net revenue per category, ties by brand.
WITH g AS (
  SELECT d.category, d.brand,
         SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
             * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))) AS n
  FROM fact_sales f
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  JOIN dim_product d ON f.product_id = d.product_id
  WHERE d.brand IS NOT NULL
  GROUP BY d.category, d.brand
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY n DESC NULLS LAST, brand) AS rk FROM g
)
SELECT category, CAST(rk AS INTEGER) AS brand_rank, brand, CAST(ROUND(n, 2) AS DOUBLE) AS total_net_revenue
FROM r WHERE rk <= 3
ORDER BY category NULLS LAST, brand_rank
