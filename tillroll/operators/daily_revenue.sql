-- Net revenue per sale date.
SELECT f.transaction_date,
       CAST(ROUND(SUM(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
            * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))), 2) AS DOUBLE) AS daily_net_revenue
FROM fact_sales f LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
GROUP BY f.transaction_date
ORDER BY f.transaction_date
