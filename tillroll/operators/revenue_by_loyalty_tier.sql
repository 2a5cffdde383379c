-- Net revenue per loyalty tier of known customers, tiers exactly as stored.
SELECT c.loyalty_tier,
       CAST(ROUND(SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
            * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))), 2) AS DOUBLE) AS total_net_revenue
FROM fact_sales f
LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.loyalty_tier
ORDER BY total_net_revenue DESC NULLS LAST, c.loyalty_tier NULLS LAST
