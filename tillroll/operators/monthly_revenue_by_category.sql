-- Units and net revenue per calendar month and product category.
SELECT CAST(date_trunc('month', f.transaction_date) AS DATE) AS month,
       d.category,
       CAST(SUM(f.quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
            * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))), 2) AS DOUBLE) AS total_net_revenue
FROM fact_sales f
LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
LEFT JOIN dim_product d ON f.product_id = d.product_id
GROUP BY 1, 2
ORDER BY 1, 2 NULLS LAST
