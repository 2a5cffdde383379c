-- Skew of sales lines over customer ids, guests as one group, with the top id.
WITH c AS (SELECT customer_id, COUNT(*) AS n FROM fact_sales GROUP BY customer_id),
g AS (SELECT MAX(n) AS mx, quantile_disc(n, 0.5) AS md, MIN(n) AS mn, COUNT(*) AS k, SUM(n) AS t FROM c),
top AS (SELECT customer_id FROM c ORDER BY n DESC, customer_id NULLS LAST LIMIT 1)
SELECT CAST(mx AS BIGINT) AS max_rows, CAST(md AS BIGINT) AS median_rows, CAST(mn AS BIGINT) AS min_rows,
       CAST(k AS BIGINT) AS num_distinct_customers,
       ((2 * CAST(mx AS HUGEINT) * 100 * 100 + t) // (2 * t)) / 100 AS hot_key_share_pct,
       ((2 * CAST(mx AS HUGEINT) * 10 + md) // (2 * md)) / 10 AS max_to_median_ratio,
       (SELECT customer_id FROM top) AS top_customer_id
FROM g
