-- First and last purchase date per buying customer.
SELECT customer_id, MIN(transaction_date) AS first_purchase_date, MAX(transaction_date) AS last_purchase_date
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
