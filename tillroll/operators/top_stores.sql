-- Ten stores with the highest rounded net revenue, ties by store id with null last.
WITH t AS (
  SELECT f.store_id,
         CAST(ROUND(SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
              * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))), 2) AS DOUBLE) AS total_net_revenue
  FROM fact_sales f LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  GROUP BY f.store_id
  ORDER BY total_net_revenue DESC NULLS LAST, f.store_id NULLS LAST
  LIMIT 10
)
SELECT t.store_id, t.total_net_revenue, s.country, s.region, s.store_type
FROM t LEFT JOIN dim_store s ON t.store_id = s.store_id
ORDER BY t.total_net_revenue DESC NULLS LAST, t.store_id NULLS LAST
