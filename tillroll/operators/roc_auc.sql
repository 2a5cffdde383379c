-- Exact ROC area of minus the line count against the 60-day label, ties counting half.
WITH snap AS (SELECT MAX(transaction_date) AS sd FROM fact_sales),
g AS (
  SELECT customer_id, COUNT(*) AS cnt, MAX(transaction_date) AS lp
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
), x AS (SELECT CAST(sd - lp > 60 AS INTEGER) AS y, -CAST(cnt AS DOUBLE) AS s FROM g, snap),
c AS (SELECT s, SUM(y) AS pos, SUM(1 - y) AS neg, COUNT(*) AS rws FROM x GROUP BY s),
w AS (SELECT *, SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - neg AS below FROM c),
a AS (SELECT SUM(CAST(pos AS HUGEINT) * (2 * below + neg)) AS num, SUM(pos) AS p, SUM(neg) AS q FROM w)
SELECT CASE WHEN p > 0 AND q > 0 THEN CAST(num AS DOUBLE) / CAST(2 * CAST(p AS HUGEINT) * q AS DOUBLE) END AS auc FROM a
