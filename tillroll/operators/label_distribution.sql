-- Buying customers per stored 60-day churn label.
WITH s AS (SELECT MAX(transaction_date) AS snap FROM fact_sales),
g AS (SELECT customer_id, MAX(transaction_date) AS lp FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(snap - lp > 60 AS INTEGER) AS churn_label, CAST(COUNT(*) AS BIGINT) AS customers
FROM g, s GROUP BY 1 ORDER BY 1
