-- Lines with a known promotion and the exact half-up mean discount per buying customer.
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
, g AS (SELECT customer_id, COUNT(*) FILTER (WHERE hit) AS promoted, SUM(r) AS rs, COUNT(*) AS c FROM o GROUP BY customer_id),
i AS (SELECT *, CAST(rs * 1000000 AS HUGEINT) AS a, CAST(c AS HUGEINT) * 1000000 AS b FROM g)
SELECT customer_id, CAST(promoted AS BIGINT) AS promoted_transaction_count,
       ((2 * a * 10000 + b) // (2 * b)) / 10000 AS avg_discount_pct
FROM i
