-- Lines, net revenue and gross margin per (region, category) pair.
WITH l AS (
  SELECT s.region, d.category,
         f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
           * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0)) AS net,
         f.quantity * CAST(d.unit_cost AS DECIMAL(12,2)) AS cost
  FROM fact_sales f
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  LEFT JOIN dim_product d ON f.product_id = d.product_id
  LEFT JOIN dim_store s ON f.store_id = s.store_id
)
SELECT region, category,
       CAST(COUNT(*) AS BIGINT) AS transaction_lines,
       CAST(ROUND(SUM(net), 2) AS DOUBLE) AS total_net_revenue,
       CAST(ROUND(SUM(net - cost), 2) AS DOUBLE) AS gross_margin
FROM l
GROUP BY region, category
ORDER BY region NULLS LAST, category NULLS LAST
