-- Exact mean net revenue per priced line, rounded half-up to cents.
WITH g AS (
  SELECT SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
             * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))) AS s,
         COUNT(f.unit_price) AS c
  FROM fact_sales f LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
), i AS (SELECT s, c, CAST(abs(s) * 1000000 AS HUGEINT) AS a, CAST(c AS HUGEINT) * 1000000 AS b FROM g)
SELECT CASE WHEN s IS NULL OR b = 0 THEN NULL
            ELSE sign(s) * ((2 * a * 100 + b) // (2 * b)) / 100 END AS avg_basket_value
FROM i
