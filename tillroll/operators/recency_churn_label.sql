-- Tenure, recency and strict 60-day churn label per buying customer.
WITH s AS (SELECT MAX(transaction_date) AS snap FROM fact_sales),
g AS (
  SELECT customer_id, MIN(transaction_date) AS fp, MAX(transaction_date) AS lp
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, CAST(snap - fp AS INTEGER) AS customer_tenure_days,
       CAST(snap - lp AS INTEGER) AS days_since_last_purchase,
       CAST(snap - lp > 60 AS INTEGER) AS churn_label
FROM g, s
