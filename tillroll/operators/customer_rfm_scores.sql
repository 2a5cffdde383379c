-- Scores from 1 to 5 by the share of customers that are strictly worse.
WITH l AS (
  SELECT f.customer_id, f.transaction_date, ROUND(f.quantity * CAST(f.unit_price AS DECIMAL(12,2)), 2) AS gross,
         COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0) AS r
  FROM fact_sales f LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  WHERE f.customer_id IS NOT NULL
),
c AS (
  SELECT customer_id,
         CAST((SELECT MAX(transaction_date) FROM fact_sales) - MAX(transaction_date) AS INTEGER) AS days_since_last_purchase,
         COUNT(*) AS transaction_count, CAST(SUM(ROUND(gross - ROUND(gross * r, 2), 2)) AS DOUBLE) AS total_revenue
  FROM l GROUP BY customer_id
)
SELECT customer_id, days_since_last_purchase, transaction_count, total_revenue,
       CAST(1 + 5 * (RANK() OVER (ORDER BY days_since_last_purchase DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY transaction_count) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total_revenue NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM c
