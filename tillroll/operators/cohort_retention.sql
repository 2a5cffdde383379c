-- Active customers and net revenue per first-purchase month and month since.
WITH l AS (
  SELECT f.customer_id, CAST(date_trunc('month', f.transaction_date) AS DATE) AS m,
         f.quantity * CAST(f.unit_price AS DECIMAL(12,2)) * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0)) AS net
  FROM fact_sales f LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  WHERE f.customer_id IS NOT NULL
),
c AS (SELECT customer_id, MIN(m) AS cohort_month FROM l GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS n FROM c GROUP BY cohort_month),
a AS (
  SELECT c.cohort_month, l.m, COUNT(DISTINCT l.customer_id) AS active, SUM(l.net) AS net
  FROM l JOIN c USING (customer_id) GROUP BY ALL
),
g AS (
  SELECT cohort_month, n, CAST(UNNEST(generate_series(cohort_month, (SELECT MAX(m) FROM l), INTERVAL 1 MONTH)) AS DATE) AS m FROM s
)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.m) AS INTEGER) AS months_since, g.n AS cohort_customers,
       COALESCE(a.active, 0) AS active_customers, COALESCE(a.active, 0) / g.n AS retention,
       COALESCE(CAST(ROUND(a.net, 2) AS DOUBLE), 0) AS net_revenue
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.m = g.m
ORDER BY g.cohort_month, months_since
