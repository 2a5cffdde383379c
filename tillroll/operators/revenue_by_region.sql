-- Net revenue per store region; unknown stores and null regions form the null group.
SELECT s.region,
       CAST(ROUND(SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
            * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))), 2) AS DOUBLE) AS total_net_revenue
FROM fact_sales f
LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
LEFT JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.region
ORDER BY total_net_revenue DESC NULLS LAST, s.region NULLS LAST
