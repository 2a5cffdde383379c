-- Trapezoidal area under the exact precision-recall points, starting at (0, P_1).
WITH snap AS (SELECT MAX(transaction_date) AS sd FROM fact_sales),
g AS (
  SELECT customer_id, COUNT(*) AS cnt, MAX(transaction_date) AS lp
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
), x AS (SELECT CAST(sd - lp > 60 AS INTEGER) AS y, -CAST(cnt AS DOUBLE) AS s FROM g, snap),
c AS (SELECT s, SUM(y) AS pos, SUM(1 - y) AS neg, COUNT(*) AS rws FROM x GROUP BY s),
w AS (
  SELECT *, SUM(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp,
         SUM(rws) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cr
  FROM c
),
v AS (
  SELECT *, CAST(cp AS DOUBLE) / cr AS pr,
         CASE WHEN cr - rws > 0 THEN CAST(cp - pos AS DOUBLE) / (cr - rws) ELSE CAST(cp AS DOUBLE) / cr END AS prev
  FROM w
), a AS (SELECT SUM(CAST(CAST(pos AS DOUBLE) * (pr + prev) / 2 AS DECIMAL(38,18))) AS t, SUM(pos) AS p FROM v)
SELECT CASE WHEN p > 0 THEN CAST(t AS DOUBLE) / p END AS area_under_pr FROM a
