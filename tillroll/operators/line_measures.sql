-- Five per-line measures, each rounded to cents before the next uses it.
WITH l AS (
  SELECT f.transaction_id,
         ROUND(f.quantity * CAST(f.unit_price AS DECIMAL(12,2)), 2) AS gross,
         ROUND(f.quantity * CAST(d.unit_cost AS DECIMAL(12,2)), 2) AS cost,
         COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0) AS r
  FROM fact_sales f
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  LEFT JOIN dim_product d ON f.product_id = d.product_id
), m AS (
  SELECT transaction_id, gross, cost, ROUND(gross * r, 2) AS disc FROM l
), n AS (
  SELECT transaction_id, gross, cost, disc, ROUND(gross - disc, 2) AS net FROM m
)
SELECT transaction_id,
       CAST(gross AS DOUBLE) AS gross_revenue,
       CAST(cost AS DOUBLE) AS cost,
       CAST(disc AS DOUBLE) AS discount_amount,
       CAST(net AS DOUBLE) AS net_revenue,
       CAST(ROUND(net - cost, 2) AS DOUBLE) AS gross_margin
FROM n
