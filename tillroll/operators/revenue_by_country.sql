-- Active stores, lines and net revenue per store country.
SELECT s.country,
       CAST(COUNT(DISTINCT f.store_id) AS BIGINT) AS stores_with_sales,
       CAST(COUNT(*) AS BIGINT) AS transaction_lines,
       CAST(ROUND(SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
            * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))), 2) AS DOUBLE) AS total_net_revenue
FROM fact_sales f
LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
LEFT JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.country
ORDER BY total_net_revenue DESC NULLS LAST, s.country NULLS LAST
