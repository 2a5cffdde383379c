-- Net revenue per store id present in the fact, the null id included.
SELECT f.store_id,
       CAST(ROUND(SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
            * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))), 2) AS DOUBLE) AS total_net_revenue
FROM fact_sales f
LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
GROUP BY f.store_id
ORDER BY total_net_revenue DESC NULLS LAST, f.store_id NULLS LAST
