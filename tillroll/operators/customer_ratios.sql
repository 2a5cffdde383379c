-- Revenue per line, margin over revenue and promoted share from the rounded totals.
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
, g AS (
  SELECT customer_id, SUM(net) AS rev, SUM(margin) AS mar, COUNT(*) FILTER (WHERE hit) AS promoted, COUNT(*) AS c
  FROM o GROUP BY customer_id
), i AS (
  SELECT *, CAST(abs(rev) * 1000000 AS HUGEINT) AS ra, CAST(abs(mar) * 1000000 AS HUGEINT) AS ma,
         CAST(promoted AS HUGEINT) * 1000000 AS pa, CAST(c AS HUGEINT) * 1000000 AS cb
  FROM g
)
SELECT customer_id,
       CASE WHEN rev IS NULL THEN NULL ELSE sign(rev) * ((2 * ra * 100 + cb) // (2 * cb)) / 100 END AS avg_transaction_value,
       CASE WHEN rev IS NULL OR mar IS NULL OR ra = 0 THEN NULL
            ELSE sign(mar) * sign(rev) * ((2 * ma * 10000 + ra) // (2 * ra)) / 10000 END AS gross_margin_pct,
       ((2 * pa * 10000 + cb) // (2 * cb)) / 10000 AS promo_transaction_pct
FROM i
