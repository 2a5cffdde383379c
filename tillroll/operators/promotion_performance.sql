-- Lines, gross, discount and net per promotion type, unmatched lines as no_promotion.
WITH l AS (
  SELECT COALESCE(p.promotion_type, 'no_promotion') AS promotion_type,
         f.quantity * CAST(f.unit_price AS DECIMAL(12,2)) AS gross,
         COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0) AS r
  FROM fact_sales f LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
)
SELECT promotion_type,
       CAST(COUNT(*) AS BIGINT) AS transaction_lines,
       CAST(ROUND(SUM(gross), 2) AS DOUBLE) AS gross_revenue,
       CAST(ROUND(SUM(gross * r), 2) AS DOUBLE) AS total_discount,
       CAST(ROUND(SUM(gross - gross * r), 2) AS DOUBLE) AS net_revenue
FROM l
GROUP BY promotion_type
ORDER BY net_revenue DESC NULLS LAST, promotion_type
