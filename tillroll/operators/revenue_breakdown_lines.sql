-- Unrounded gross, discount, net and cost of every sales line.
WITH l AS (
  SELECT f.transaction_id,
         f.quantity * CAST(f.unit_price AS DECIMAL(12,2)) AS gross,
         COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0) AS d,
         f.quantity * CAST(d.unit_cost AS DECIMAL(12,2)) AS cost
  FROM fact_sales f
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  LEFT JOIN dim_product d ON f.product_id = d.product_id
)
SELECT transaction_id,
       CAST(gross AS DOUBLE) AS gross_revenue,
       CAST(gross * d AS DOUBLE) AS discount_amount,
       CAST(gross - gross * d AS DOUBLE) AS net_revenue,
       CAST(cost AS DOUBLE) AS cost
FROM l
