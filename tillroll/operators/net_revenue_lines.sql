-- Unrounded net revenue of every sales line, exact on decimals.
SELECT f.transaction_id,
       CAST(f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
            * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0)) AS DOUBLE) AS net_revenue
FROM fact_sales f LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
