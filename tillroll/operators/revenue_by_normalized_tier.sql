-- Net revenue and customers per trimmed, lower-cased loyalty tier of known customers.
WITH c AS (
  SELECT f.customer_id,
         SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
             * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))) AS net
  FROM fact_sales f LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  WHERE f.customer_id IS NOT NULL
  GROUP BY f.customer_id
)
SELECT lower(trim(d.loyalty_tier)) AS loyalty_tier, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(ROUND(SUM(c.net), 2) AS DOUBLE) AS total_net_revenue
FROM c JOIN dim_customer d ON c.customer_id = d.customer_id
GROUP BY 1
ORDER BY total_net_revenue DESC NULLS LAST, loyalty_tier NULLS LAST
