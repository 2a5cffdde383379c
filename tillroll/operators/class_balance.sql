-- Rows and exact half-up share per rank churn label.
WITH l AS (
  SELECT f.customer_id, f.store_id, f.quantity, f.transaction_date,
         d.category, d.brand, p.promotion_type, p.promotion_id IS NOT NULL AS hit,
         COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0) AS r,
         ROUND(f.quantity * CAST(f.unit_price AS DECIMAL(12,2)), 2) AS gross,
         ROUND(f.quantity * CAST(d.unit_cost AS DECIMAL(12,2)), 2) AS cost
  FROM fact_sales f
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  LEFT JOIN dim_product d ON f.product_id = d.product_id
  WHERE f.customer_id IS NOT NULL
), m AS (SELECT *, ROUND(gross * r, 2) AS disc FROM l),
n AS (SELECT *, ROUND(gross - disc, 2) AS net FROM m),
o AS (SELECT *, ROUND(net - cost, 2) AS margin FROM n),
snap AS (SELECT MAX(transaction_date) AS sd FROM fact_sales),
g AS (
  SELECT customer_id, SUM(gross) AS tg, SUM(disc) AS td, SUM(net) AS tr, SUM(cost) AS tc, SUM(margin) AS tm,
         SUM(quantity) AS tq, COUNT(*) AS cnt, COUNT(*) FILTER (WHERE hit) AS promoted, SUM(r) AS rs,
         COUNT(DISTINCT category) AS dc, COUNT(DISTINCT brand) AS db, COUNT(DISTINCT store_id) AS ds,
         COUNT(DISTINCT promotion_type) AS dp, MIN(transaction_date) AS fp, MAX(transaction_date) AS lp
  FROM o GROUP BY customer_id
), h AS (
  SELECT *, CAST(abs(tr) * 1000000 AS HUGEINT) AS ra, CAST(abs(tm) * 1000000 AS HUGEINT) AS ma,
         CAST(rs * 1000000 AS HUGEINT) AS sa, CAST(promoted AS HUGEINT) * 1000000 AS pa,
         CAST(cnt AS HUGEINT) * 1000000 AS cb
  FROM g
), mi AS (
  SELECT customer_id,
         CAST(tg AS DOUBLE) AS total_gross_revenue, CAST(td AS DOUBLE) AS total_discount,
         CAST(tr AS DOUBLE) AS total_revenue, CAST(tc AS DOUBLE) AS total_cost, CAST(tm AS DOUBLE) AS total_gross_margin,
         CAST(tq AS DOUBLE) AS total_quantity, CAST(cnt AS DOUBLE) AS transaction_count,
         CAST(promoted AS DOUBLE) AS promoted_transaction_count,
         ((2 * sa * 10000 + cb) // (2 * cb)) / 10000 AS avg_discount_pct,
         CAST(dc AS DOUBLE) AS distinct_categories, CAST(db AS DOUBLE) AS distinct_brands,
         CAST(ds AS DOUBLE) AS distinct_stores, CAST(dp AS DOUBLE) AS distinct_promotion_types,
         CASE WHEN tr IS NULL THEN NULL ELSE sign(tr) * ((2 * ra * 100 + cb) // (2 * cb)) / 100 END AS avg_transaction_value,
         CASE WHEN tr IS NULL OR tm IS NULL OR ra = 0 THEN NULL
              ELSE sign(tm) * sign(tr) * ((2 * ma * 10000 + ra) // (2 * ra)) / 10000 END AS gross_margin_pct,
         ((2 * pa * 10000 + cb) // (2 * cb)) / 10000 AS promo_transaction_pct,
         CAST(sd - fp AS DOUBLE) AS customer_tenure_days,
         CAST(sd - lp AS INTEGER) AS days_since_last_purchase
  FROM h, snap
), inputs AS (
  SELECT * FROM mi
  WHERE total_gross_revenue IS NOT NULL AND total_discount IS NOT NULL AND total_revenue IS NOT NULL
    AND total_cost IS NOT NULL AND total_gross_margin IS NOT NULL AND avg_transaction_value IS NOT NULL
    AND gross_margin_pct IS NOT NULL
), ranked AS (
  SELECT customer_id, days_since_last_purchase,
         ROW_NUMBER() OVER (ORDER BY days_since_last_purchase, customer_id) AS pos, COUNT(*) OVER () AS n
  FROM inputs
), labels AS (
  SELECT customer_id, days_since_last_purchase, CAST(pos > (n * 3) // 4 AS INTEGER) AS churn_label FROM ranked
), c AS (SELECT churn_label, COUNT(*) AS k FROM labels GROUP BY churn_label),
t AS (SELECT SUM(k) AS total FROM c)
SELECT churn_label, CAST(k AS BIGINT) AS rows, ((2 * CAST(k AS HUGEINT) * 10000 + total) // (2 * total)) / 10000 AS share
FROM c, t ORDER BY churn_label
