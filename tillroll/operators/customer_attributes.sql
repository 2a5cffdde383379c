-- Stored loyalty tier and region of the earliest purchase per buying customer.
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
, ids AS (SELECT DISTINCT customer_id FROM o),
r AS (
  SELECT customer_id, region,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_ts, region) AS rn
  FROM o WHERE region IS NOT NULL
)
SELECT ids.customer_id, c.loyalty_tier, r.region AS primary_region
FROM ids
LEFT JOIN dim_customer c ON ids.customer_id = c.customer_id
LEFT JOIN r ON ids.customer_id = r.customer_id AND r.rn = 1
