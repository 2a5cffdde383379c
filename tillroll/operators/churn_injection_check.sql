-- Buying customers and lines by half-year segment around 2024-07-01.
WITH c AS (
  SELECT customer_id, bool_or(transaction_date < DATE '2024-07-01') AS b,
         bool_or(transaction_date >= DATE '2024-07-01') AS a, COUNT(*) AS n
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
), s AS (
  SELECT CASE WHEN b AND a THEN 'both_halves' WHEN b THEN 'first_half_only' ELSE 'second_half_only' END AS segment,
         COUNT(*) AS customers, SUM(n) AS lines
  FROM c GROUP BY 1
), t AS (SELECT COUNT(*) AS total FROM c)
SELECT segment, CAST(customers AS BIGINT) AS customers, CAST(lines AS BIGINT) AS lines,
       ((2 * CAST(customers AS HUGEINT) * 10000 + total) // (2 * total)) / 10000 AS share
FROM s, t ORDER BY segment
