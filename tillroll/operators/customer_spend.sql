-- Money totals, units and lines per buying customer from the rounded line measures.
WITH l AS (
  SELECT f.customer_id, f.store_id, f.quantity, f.transaction_ts, f.transaction_date,
         d.category, d.brand, s.region, p.promotion_type, p.promotion_id IS NOT NULL AS hit,
         COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0) AS r,
         ROUND(f.quantity * CAST(f.unit_price AS DECIMAL(12,2)), 2) AS gross,
         ROUND(f.quantity * CAST(d.unit_cost AS DECIMAL(12,2)), 2) AS cost
  FROM fact_sales f
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  LEFT JOIN dim_product d ON f.product_id = d.product_id
  LEFT JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.customer_id IS NOT NULL
), m AS (SELECT *, ROUND(gross * r, 2) AS disc FROM l),
n AS (SELECT *, ROUND(gross - disc, 2) AS net FROM m),
o AS (SELECT *, ROUND(net - cost, 2) AS margin FROM n)
SELECT customer_id,
       CAST(SUM(gross) AS DOUBLE) AS total_gross_revenue, CAST(SUM(disc) AS DOUBLE) AS total_discount,
       CAST(SUM(net) AS DOUBLE) AS total_revenue, CAST(SUM(cost) AS DOUBLE) AS total_cost,
       CAST(SUM(margin) AS DOUBLE) AS total_gross_margin, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(COUNT(*) AS BIGINT) AS transaction_count
FROM o GROUP BY customer_id
