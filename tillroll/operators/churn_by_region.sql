-- Customers, exact half-up churn rate and mean total revenue per primary_region.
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
, snap AS (SELECT MAX(transaction_date) AS sd FROM fact_sales),
g AS (SELECT customer_id, SUM(net) AS rev, MAX(transaction_date) AS lp FROM o GROUP BY customer_id),
f AS (
  SELECT c.region AS primary_region, CAST(sd - lp > 60 AS INTEGER) AS churn_label, rev
  FROM g LEFT JOIN (SELECT customer_id, region FROM (SELECT customer_id, region, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_ts, region) AS rn FROM o WHERE region IS NOT NULL) WHERE rn = 1) c ON g.customer_id = c.customer_id, snap
), a AS (
  SELECT primary_region, COUNT(*) AS customers, SUM(churn_label) AS churned, SUM(rev) AS rv, COUNT(rev) AS rn FROM f GROUP BY primary_region
), i AS (
  SELECT *, CAST(churned AS HUGEINT) * 1000000 AS ca, CAST(customers AS HUGEINT) * 1000000 AS cb,
         CAST(abs(rv) * 1000000 AS HUGEINT) AS va, CAST(rn AS HUGEINT) * 1000000 AS vb
  FROM a
)
SELECT primary_region, CAST(customers AS BIGINT) AS customers,
       ((2 * ca * 10000 + cb) // (2 * cb)) / 10000 AS churn_rate,
       CASE WHEN rv IS NULL OR vb = 0 THEN NULL ELSE sign(rv) * ((2 * va * 100 + vb) // (2 * vb)) / 100 END AS avg_total_revenue
FROM i ORDER BY primary_region NULLS LAST
